"""Test byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_texts_by_id,
    generate_edge_case_rows,
    collect_by_id,
    documents,
)
from tillflow.llm import blocks
from tillflow.llm.suffix_array import longest_previous_factors
from tillflow.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        substrings = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removed_positions = {
            pos + i
            for pos, substring in enumerate(substrings)
            if substring in seen
            for i in range(length)
        }
        seen.update(substrings)
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results[doc_id] = (doc_id, len(data), list(zip(starts, ends)), deduped_bytes)
    return results


@pytest.mark.parametrize(
    "length, shard, block_bytes", [(50, 100_000, 1 << 20), (17, 200, 300)]
)
def test_matches_brute_force_across_shard_sizes(
    spark, monkeypatch, length, shard, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rows = generate_edge_case_rows(length)
    result = collect_by_id(remove_repeated_bytes(documents(spark, rows), length, shard))
    assert result == brute_force_dedup(to_texts_by_id(rows), length)


def test_matches_do_not_cross_document_boundaries(spark):
    left = "abcdefghijklmnopqrstuvwxyz0123"
    right = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    rows = [(1, left), (2, right), (3, left + right), (4, (left + right)[:49] + "!")]
    assert not any(
        row.spans for row in remove_repeated_bytes(documents(spark, rows)).collect()
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(st.text("\0ab", min_size=6, max_size=60), st.integers(1, 6), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, depth, suffixes_per_position):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    substrings = [data[start : start + depth] for start in starts]
    positions = starts // suffixes_per_position
    expected = [
        max(
            (
                len(os.path.commonprefix([substrings[i], substrings[j]]))
                for j in earlier_indices
            ),
            default=0,
        )
        for i, earlier_indices in enumerate(
            np.flatnonzero(positions < pos) for pos in positions
        )
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, positions, depth
    )
    assert actual.tolist() == expected
