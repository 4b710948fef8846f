"""Test benchmark leak detection against brute-force containment of all document-item pairs."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import (
    to_texts_by_id,
    generate_edge_case_rows,
    collect_by_id,
    documents,
    random_text,
)
from tillflow.llm import decontamination
from tillflow.llm.decontamination import summarise_contamination, find_leaks


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_leaks_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    item_texts = [random_text(rng, size) for size in (3, 5, 9, 14, 24, 40, 64, 200)]
    rows = generate_edge_case_rows()
    for item_text in item_texts:
        words = item_text.split()
        variants = [
            item_text,
            item_text.upper(),
            ",\n".join(words),
            *(" ".join(words[n:]) for n in (2, 4, 9)),
        ]
        for variant in variants:
            context = (random_text(rng, rng.choice([0, 30, 1500])) for _ in range(2))
            rows.append((2000 + len(rows), f" {variant} ".join(context)))
    items = [
        *enumerate(item_texts),
        (7, item_texts[7]),
        (8, None),
        (9, "?!"),
        (None, item_texts[5]),
    ]

    texts, expected = to_texts_by_id(rows), {}
    ngrams_by_width = {
        width: {doc_id: shingles(text, width) for doc_id, text in texts.items()}
        for width in (3, 5)
    }
    for item_id, item_text in items:
        width = 3 if item_text == item_texts[0] else 5
        if item_ngrams := shingles(item_text, width):
            containment = {
                doc_id: len(item_ngrams & ngrams) / len(item_ngrams)
                for doc_id, ngrams in ngrams_by_width[width].items()
            }
            expected |= {
                (doc_id, item_id): score
                for doc_id, score in containment.items()
                if score >= 0.8
            }
    assert 0.8 in expected.values()

    leaks = find_leaks(documents(spark, rows), make_items_df(spark, items)).collect()
    assert {(row.doc_id, row.item_id): row.containment for row in leaks} == expected
    assert len(leaks) == len(expected)


def test_summary_includes_every_document(spark):
    docs = documents(
        spark, [(1, "so one two three four five six"), (2, "one two"), (3, None)]
    )
    result = collect_by_id(
        summarise_contamination(
            docs, make_items_df(spark, [(1, "One two three four five six.")])
        )
    )
    assert result == {
        1: (1, True, 1, 1.0),
        2: (2, False, 0, 0.0),
        3: (3, False, 0, 0.0),
    }


def test_empty_tables(spark):
    summary_df = summarise_contamination(
        documents(spark, [(1, "text")]), make_items_df(spark, [])
    )
    assert summary_df.collect() == [(1, False, 0, 0.0)]
    assert (
        find_leaks(documents(spark, []), make_items_df(spark, [(1, "text")])).collect()
        == []
    )
