"""Test word-window deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    to_texts_by_id,
    generate_edge_case_rows,
    collect_by_id,
    documents,
    random_text,
    split_words,
)
from tillflow.llm import blocks
from tillflow.llm.substring_dedup import remove_repeated_windows


def brute_force_dedup(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in texts.items():
        words = split_words(text)
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id] = (doc_id, len(words), len(removed_positions), deduped_text)
    return results


@pytest.mark.parametrize("window, seed, block_bytes", [(13, 4, 1 << 20), (5, 1, 300)])
def test_matches_brute_force_across_block_sizes(
    spark, monkeypatch, window, seed, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rows = generate_edge_case_rows(window)
    result = collect_by_id(
        remove_repeated_windows(documents(spark, rows), window, seed)
    )
    assert result == brute_force_dedup(to_texts_by_id(rows), window)


def test_corpus_without_duplicates_is_unchanged(spark):
    rows = [(doc_id, random_text(random.Random(doc_id), 40)) for doc_id in range(3)]
    result = collect_by_id(remove_repeated_windows(documents(spark, rows)))
    assert {doc_id: row.text for doc_id, row in result.items()} == dict(rows)


def test_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
