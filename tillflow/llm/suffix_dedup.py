"""Deduplicate byte strings with longest-previous-factor arrays, keeping the first occurrence.

A suffix array over the whole corpus would not fit in memory, so suffixes are sharded by content. A
suffix's *anchor* is its minimizer: the half-length substring of its first `length` bytes with the
minimum hash. Suffixes that match over `length` bytes have the same anchor and go to the same shard.
Consecutive suffixes usually share an anchor, so they are shuffled as one short *piece* of text.

1. Suffixes whose anchor occurs nowhere else can't match and are pruned before pieces are shuffled.
2. Duplicate pieces contain identical suffixes, so only the first occurrence is sorted.
3. Each shard sorts its suffixes and finds earlier matches from the suffix order.

A short line that appears in many documents with different context creates a hot anchor. Its pieces
are salted across several shards. Only those of their suffixes that remain unmatched go to a second
pass, which is sharded by all `length` bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import sharing
from tillflow.llm.blocks import (
    Columns,
    binary_column,
    sliding_uint64,
    flatten_to_bytes,
    map_blocks,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tillflow.llm.corpus import select_deduplicated_texts, stage
from tillflow.llm.suffix_array import longest_previous_factors
from tillflow.operators.joins import join_lookup
from tillflow.operators.series import union_by_name
from tillflow.sources.scratch import Staged

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_PIECE_SCHEMA = "doc_id long, start int, count int, anchor long, piece binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_CHUNK_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, shard_suffixes: int = 100_000
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs under a smaller `doc_id`.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries.
    `shard_suffixes` is the approximate number of suffixes per suffix array; it bounds task memory
    and does not affect the result.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and exclusive `end`), and the
    `kept` bytes, which may be split in the middle of a multi-byte character.

    A null text is treated as empty, and texts shorter than `length` are unchanged. Duplicates
    within a document are kept. Rows with a null `doc_id` are dropped, duplicate ids keep the
    maximum text, and other columns are ignored. Empty input returns an empty result.
    """
    if length < 16 or shard_suffixes < 1:
        raise ValueError("length must be at least 16 and shard_suffixes positive")
    texts = select_deduplicated_texts(docs)
    anchor_runs = sharing.map_to_runs(texts, partial(_anchor_runs, length=length))
    with stage(
        sharing.group_runs_by_document(sharing.filter_shared_runs(anchor_runs))
    ) as candidates:
        runs = _stage_duplicate_runs(texts.join(candidates.rows, "doc_id"), length)

    with runs, _stage_first_pass(texts, runs, length, shard_suffixes) as first_pass:
        unresolved = first_pass.rows.dropna(subset="piece").withColumns(
            {"anchor": F.xxhash64("piece"), "crowded": F.lit(False)}
        )
        match_dfs = [
            runs.rows.filter("later"),
            first_pass.rows.filter("piece IS NULL"),
            _find_repeated_runs(
                unresolved, length, first_pass.stats["unsettled"] // shard_suffixes + 1
            ),
        ]
        duplicate_runs = stage(sharing.group_runs_by_document(union_by_name(match_dfs)))
    texts_with_runs = texts.join(duplicate_runs.rows, "doc_id", "left")
    return map_blocks(
        texts_with_runs, partial(_remove_covered_bytes, length=length), _RESULT_SCHEMA
    )


def _stage_duplicate_runs(candidates: DataFrame, length: int) -> Staged:
    """Flag runs that duplicate an earlier piece as `later`, by anchor and hash instead of bytes."""
    keyed_runs = sharing.map_to_runs(
        candidates, partial(_build_keyed_pieces, length=length), "anchor long"
    )
    is_first = ~F.col("later")
    flagged_runs = sharing.flag_later_duplicates(keyed_runs, "anchor").select(
        "doc_id",
        "start",
        "count",
        "later",
        F.when(is_first, F.col("anchor")).alias("anchor"),
    )
    return stage(flagged_runs, suffixes=F.sum(F.when(is_first, F.col("count"))))


def _stage_first_pass(
    texts: DataFrame, runs: Staged, length: int, shard_suffixes: int
) -> Staged:
    """Search the first occurrence of each piece for matches, salting hot anchors by `doc_id`."""
    first_runs = runs.rows.filter("NOT later")
    num_salts = F.ceil(F.sum("count") * 2 / shard_suffixes).alias("parts")
    salt = F.pmod(F.xxhash64("doc_id"), "parts")
    with stage(
        first_runs.groupBy("anchor").agg(num_salts).filter("parts > 1")
    ) as hot_anchors:
        texts_with_runs = texts.join(
            sharing.group_runs_by_document(first_runs), "doc_id"
        )
        pieces = map_blocks(
            texts_with_runs, partial(_extract_pieces, length=length), _PIECE_SCHEMA
        )
        salted = join_lookup(pieces, hot_anchors.rows, "anchor").withColumns(
            {
                "anchor": F.xxhash64("anchor", salt),
                "crowded": F.col("parts").isNotNull(),
            }
        )
        num_shards = (runs.stats["suffixes"] or 0) // shard_suffixes + 1
        return stage(
            _find_repeated_runs(salted, length, num_shards), unsettled=F.count("piece")
        )


def _find_repeated_runs(pieces: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return runs of suffixes whose longest previous factor within their shard reaches `length`.

    Unmatched suffixes of salted (`crowded`) pieces are also returned, each as a separate `piece`.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(shard["piece"].combine_chunks())
        counts = np.diff(offsets) - length + 1
        suffixes = concat_ranges(offsets[:-1], counts)
        rows = np.repeat(np.arange(len(shard)), counts)
        doc_ids = shard["doc_id"].to_numpy()
        matched = (
            longest_previous_factors(data, suffixes, doc_ids[rows], length, length)
            >= length
        )
        starts, ends = merge_spans(suffixes[matched], suffixes[matched] + 1)
        unresolved = suffixes[~matched & shard["crowded"].to_numpy()[rows]]

        def build_runs_table(
            positions: np.ndarray, counts: np.ndarray, pieces: pa.Array
        ) -> pa.Table:
            rows = np.searchsorted(offsets, positions, "right") - 1
            doc_offsets = shard["start"].to_numpy()[rows] + positions - offsets[rows]
            columns = [
                doc_ids[rows],
                doc_offsets.astype(np.int32),
                counts.astype(np.int32),
                pieces,
            ]
            return pa.table(columns, names=["doc_id", "start", "count", "piece"])

        ones = np.ones_like(unresolved)
        unresolved_bytes = sliding_window_view(data, length)[unresolved].ravel()
        return pa.concat_tables(
            [
                build_runs_table(
                    starts, ends - starts, pa.nulls(len(starts), pa.binary())
                ),
                build_runs_table(
                    unresolved,
                    ones,
                    binary_column(unresolved_bytes, lengths_to_offsets(ones * length)),
                ),
            ]
        )

    shard = F.pmod("anchor", F.lit(num_shards)).alias("shard")
    sharded = pieces.select("doc_id", "start", "piece", "crowded", shard).groupBy(
        "shard"
    )
    return sharded.applyInArrow(
        search_shard, "doc_id long, start int, count int, piece binary"
    )


def _minimizer_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum half-length n-gram hash in each `length`-byte window of `data`."""
    ngram_size = length // 2
    chunk_hashes = sliding_uint64(data) * _ODD_MULTIPLIER
    chunk_hashes ^= chunk_hashes >> np.uint64(32)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        hashes += chunk_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered, num_ngrams = 1, length - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of each suffix of `data`, in chunks that fit the CPU cache."""
    anchors = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _CACHE_CHUNK_BYTES):
        minimizers = _minimizer_hashes(
            data[start : start + _CACHE_CHUNK_BYTES + length - 1], length
        )
        anchors[start : start + len(minimizers)] = minimizers
    return anchors


def _anchor_runs(block: pa.RecordBatch, length: int) -> Columns:
    """Split each text's suffixes of at least `length` bytes into runs that share an anchor."""
    data, offsets = flatten_to_bytes(block["text"])
    anchors = _compute_anchors(data, length)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = True
    # Cap the piece size, since a text of one repeated character has a single anchor throughout.
    is_boundary[::_CACHE_CHUNK_BYTES] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    counts = (
        np.minimum(boundaries[1:], offsets[rows + 1] - length + 1) - boundaries[:-1]
    )
    starts, rows, counts = (
        column[counts > 0] for column in (boundaries[:-1], rows, counts)
    )
    doc_ids = block["doc_id"].to_numpy()[rows]
    return sharing.build_keyed_runs(
        mix64(anchors[starts]), doc_ids, starts - offsets[rows], counts
    )


def _extract_pieces(block: pa.RecordBatch, length: int) -> Columns:
    """Extract the bytes and anchor of each run."""
    data, offsets = flatten_to_bytes(block["text"])
    rows, starts, counts = sharing.unpack_runs(block)
    text = data.tobytes()
    positions = offsets[rows] + starts
    return {
        "doc_id": block["doc_id"].to_numpy()[rows],
        "start": starts,
        "count": counts,
        "anchor": mix64(_compute_anchors(data, length)[positions]).view(np.int64),
        "piece": [
            text[start:end]
            for start, end in zip(
                positions.tolist(), (positions + counts + length - 1).tolist()
            )
        ],
    }


def _build_keyed_pieces(block: pa.RecordBatch, length: int) -> Columns:
    pieces = _extract_pieces(block, length)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces["piece"]), np.uint64)
    runs = sharing.build_keyed_runs(
        keys, pieces["doc_id"], pieces["start"], pieces["count"]
    )
    return {**runs, "anchor": pieces["anchor"]}


def _remove_covered_bytes(block: pa.RecordBatch, length: int) -> Columns:
    data, offsets = flatten_to_bytes(block["text"])
    rows, starts, counts = sharing.unpack_runs(block)
    # Pack the row index into the upper bits so that spans from different texts never merge.
    starts = (rows << 32) + starts
    starts, ends = merge_spans(starts, starts + counts + length - 1)
    rows = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(offsets[rows] + starts, ends - starts)] = False
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": binary_column(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
