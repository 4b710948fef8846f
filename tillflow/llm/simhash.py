"""Near-duplicate detection with SimHash fingerprints, joined on single-bit deletion signatures.

Fingerprints within Hamming distance d are split into d // 2 + 1 segments, so at least one segment
differs in at most one bit. Each segment is indexed once per bit, with that bit deleted.
Near-duplicate fingerprints then share a signature. The segments are about twice as long, and so far
more selective, than the d + 1 segments that exact matching would require.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.blocks import Columns, Words, map_blocks, lengths_to_offsets
from tillflow.llm.corpus import select_deduplicated_texts, stage
from tillflow.operators.graph import find_connected_components
from tillflow.operators.joins import repartition_for_fan_out, join_lookup

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_TILE = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    skew_threshold: int = 16,
) -> DataFrame:
    """Cluster documents whose fingerprints are transitively within `max_distance` bits.

    Returns `doc_id`, `fingerprint` (a long) and `component_id`, the cluster's smallest `doc_id`.
    `skew_threshold` is passed to `find_near_duplicate_edges` and does not affect the result.

    Exact duplicates share a fingerprint and form a single node. Null and blank texts have
    fingerprint zero. Rows with a null `doc_id` are dropped, duplicate ids keep the maximum text,
    and other columns are ignored. Empty input returns an empty result.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words)).rows
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    with distinct:
        edges = find_near_duplicate_edges(
            distinct.rows.select("fingerprint"), max_distance, skew_threshold
        )
        labels = find_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled = stage(
            distinct.rows.join(labels, "fingerprint", "left").withColumn(
                "label", F.coalesce("label", "fingerprint")
            )
        ).rows
    component_ids = labeled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_lookup(labeled, component_ids, "label").select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, components, "fingerprint")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's `doc_id` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Shingles are ASCII-lowercased word n-grams; a text shorter than `shingle_words` is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_fn = partial(_fingerprint_block, shingle_words=shingle_words)
    return map_blocks(
        select_deduplicated_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int = 16
) -> DataFrame:
    """Return edges `a`, `b` connecting all distinct fingerprints within `max_distance` bits.

    Signatures shared by up to `skew_threshold` fingerprints use a self-join. Hot signatures, caused
    by large near-duplicate clusters, are compared in tiles, which emit a spanning forest instead of
    all pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    variants = _deletion_variants(
        repartition_for_fan_out(fingerprints, "fingerprint"), max_distance
    )
    bucket_sizes = variants.groupBy("signature").agg(F.count("*").alias("size"))
    hot_keys = stage(bucket_sizes.filter(F.col("size") > skew_threshold)).rows

    # Spark's size estimate ignores the 64x fan-out from fingerprints to variants, so it would
    # broadcast the variants. These joins are written to prevent that.
    sparse = join_lookup(variants, hot_keys, "signature", "left_anti").hint("merge")
    dense = stage(join_lookup(variants, hot_keys, "signature", "left_semi")).rows
    a = F.col("a.fingerprint")
    b = F.col("b.fingerprint")
    within_distance = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    pairs = sparse.alias("a").join(
        sparse.alias("b"), _candidate_pair_condition(a < b) & within_distance
    )
    forests = _tile_spanning_forests(
        join_lookup(dense, hot_keys, "signature"), max_distance
    )
    return pairs.select(a.alias("a"), b.alias("b")).unionByName(forests)


def _deletion_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per fingerprint and `bit`; `signature` hashes the segment with that bit masked.

    `leading` flags the first variant of each segment.
    """
    wildcards = []
    for segment in np.array_split(
        np.arange(_FINGERPRINT_BITS, dtype=np.uint64), max_distance // 2 + 1
    ):
        bits = (np.uint64(1) << segment).view(np.int64).tolist()
        wildcards += [
            f"struct({sum(bits) - bit}L, {bit}L, {bit == bits[0]})" for bit in bits
        ]
    inline_expr = f"inline(array({', '.join(wildcards)})) AS (rest, wildcard, leading)"
    return fingerprints.selectExpr("fingerprint", inline_expr).selectExpr(
        "fingerprint",
        "xxhash64(wildcard, fingerprint & rest) AS signature",
        "(fingerprint & wildcard) != 0 AS bit",
        "leading",
    )


def _candidate_pair_condition(once: Column) -> Column:
    """Build the join condition for candidate pairs `a` and `b` that share a signature.

    Pairs that differ in the deleted bit share only this variant of the segment. Pairs that agree
    share all its variants, so they match only on the leading one, ordered by the `once` predicate.
    """
    bit_a, bit_b = F.col("a.bit"), F.col("b.bit")
    exact_match = (bit_a == bit_b) & F.col("a.leading") & F.col("b.leading") & once
    return (F.col("a.signature") == F.col("b.signature")) & (
        (bit_a < bit_b) | exact_match
    )


def _tile_spanning_forests(variants: DataFrame, max_distance: int) -> DataFrame:
    tile = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / _TILE))
    tiles = variants.groupBy("signature", "leading", "bit", tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    tiles = stage(tiles).rows
    tile_pairs = tiles.alias("a").join(
        tiles.alias("b"), _candidate_pair_condition(F.col("a.tile") <= F.col("b.tile"))
    )
    repartitioned = repartition_for_fan_out(
        tile_pairs.selectExpr("a.members AS a", "b.members AS b"), "a", "b"
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_edges(a.values.to_numpy(), b.values.to_numpy(), max_distance)
                for a, b in zip(batch["a"], batch["b"])
            ]
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), names=["a", "b"]
            )

    return repartitioned.mapInArrow(compare_tiles, "a long, b long")


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare two tiles and link each connected component's members to one representative."""
    adjacency = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    adjacency = adjacency[row_mask][:, column_mask]
    sentinel = np.iinfo(np.int64).max
    left_labels = left
    while True:
        right_labels = np.where(adjacency, left_labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        new_left_labels = np.where(adjacency, right_labels, sentinel).min(
            axis=1, initial=sentinel
        )
        if (new_left_labels == left_labels).all():
            return np.stack(
                [
                    np.concatenate([left, right]),
                    np.concatenate([left_labels, right_labels]),
                ]
            )
        left_labels = new_left_labels


def _fingerprint_block(block: pa.RecordBatch, shingle_words: int) -> Columns:
    words = Words(pc.ascii_lower(block["text"]))
    byte_offsets = lengths_to_offsets(pc.binary_length(words.all).to_numpy() + 1)
    digest, fingerprints = xxhash.xxh64_digest, []
    for row, text in enumerate(words.joined().cast(pa.binary()).to_pylist()):
        starts = byte_offsets[words.offsets[row] : words.offsets[row + 1] + 1]
        starts = starts - starts[0]
        ends = starts[max(min(shingle_words, words.counts[row]), 1) :] - 1
        hashes = [
            digest(text[start:end], _HASH_SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        fingerprints.append(
            np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2)
        )
    signed = np.concatenate(fingerprints).view(">i8").astype(np.int64)
    return {"doc_id": block["doc_id"], "fingerprint": signed}
