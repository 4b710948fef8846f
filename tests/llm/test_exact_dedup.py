"""Test exact deduplication with the perfect hash index against a group-by-text reference."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.corpora import (
    to_texts_by_id,
    ascii_lower,
    generate_edge_case_rows,
    collect_by_id,
    documents,
)
from tillflow.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tillflow.llm.perfect_hash import PerfectHash


def test_keeps_largest_id_per_text(spark):
    rows = generate_edge_case_rows() + [(2001, "Été"), (2002, "été"), (2003, "ÉTé")]
    texts = {doc_id: ascii_lower(text) for doc_id, text in to_texts_by_id(rows).items()}
    expected = {}
    for doc_id, text in texts.items():
        group = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).digest()
        expected[doc_id] = (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            digest,
        )
    assert collect_by_id(find_exact_duplicates(documents(spark, rows))) == expected


def test_saved_index_deduplicates_and_resolves_hash_collisions(spark, tmp_path):
    def hash_by_length(text: bytes) -> bytes:
        """Return a deliberately weak digest so that all texts of equal length collide."""
        return len(text).to_bytes(32, "little")

    history_df = documents(
        spark, [(1, "old"), (2, "OLD"), (3, "older"), (4, "unrepeated")]
    )
    DigestIndex.build(history_df, shard_keys=1, digest=hash_by_length).save(
        str(tmp_path / "index")
    )
    index = DigestIndex.load(spark, str(tmp_path / "index"), history_df, hash_by_length)
    new_texts = ["Old", "older", "new", "NEW", "odd", "four", "FOUR", "five"]
    result = collect_by_id(
        find_exact_duplicates(documents(spark, enumerate(new_texts, 10)), index)
    )
    assert index.shards == 4
    assert [result[doc_id].keep_id for doc_id in range(10, 18)] == [
        2,
        3,
        13,
        13,
        14,
        16,
        16,
        17,
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hash_function_is_perfect_and_minimal(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert len(perfect_hash.bits) * 8 <= 4 * size + 64


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 4), np.uint64))
