"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    to_texts_by_id,
    ascii_lower,
    generate_edge_case_rows,
    collect_by_id,
    documents,
    random_text,
    split_words,
)
from tillflow.llm import simhash


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    original = random_text(rng, 400)
    rows = generate_edge_case_rows() + [
        (2000 + n, f"{original} {random_text(rng, n)}") for n in range(30)
    ]
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in to_texts_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    result = collect_by_id(simhash.find_near_duplicates(documents(spark, rows)))
    assert {doc_id: row.fingerprint for doc_id, row in result.items()} == fingerprints
    groups = {doc_id: row.component_id for doc_id, row in result.items()}
    assert groups == reference_components(fingerprints, edges)


@pytest.mark.parametrize("max_distance, crowd", [(4, 10_000), (4, 1), (3, 4), (1, 2)])
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(simhash, "_TILE", 8)
    rng, fingerprints = random.Random(max_distance), set()
    for size in [1] * 150 + [60]:
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(1, 6)) for _ in range(size))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in [[], *bit_flips]
        }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual_edges = [
        tuple(edge)
        for edge in simhash.find_near_duplicate_edges(df, max_distance, crowd).collect()
    ]
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(fingerprints, actual_edges) == reference_components(
        fingerprints, expected_edges
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
