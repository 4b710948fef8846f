"""Detect text spans that are duplicated across documents.

A *run* is a range of consecutive windows in one document, defined by `start` and `count`. Its `key`
identifies text that all of those windows contain.

A passage may appear in a third of all documents, so shuffling directly on its key would cause
severe skew. Each block of documents therefore resolves duplicates locally first. Only the block's
first document with a given key keeps that key for comparison across blocks. The rest are known to
be later duplicates, so their keys are salted to spread them across partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.blocks import Columns, map_blocks, mix64

_RUN_SCHEMA = "key long, doc_id long, start int, count int, standing tinyint"

# Duplicate status of a run within its block, stored in the `standing` column.
_ALONE, _FIRST, _LATER = 0, 1, 2


def map_to_runs(
    texts: DataFrame, block_fn: Callable[[pa.RecordBatch], Columns], *extra_fields: str
) -> DataFrame:
    """Apply `block_fn`, which returns a block's keyed runs plus any `extra_fields` (given as DDL).

    A run's shuffle key depends on the other rows in its block. Sorting first ensures that a task
    retried after executor loss gets the same blocks.
    """
    return map_blocks(
        texts.sortWithinPartitions("doc_id"),
        block_fn,
        ", ".join([_RUN_SCHEMA, *extra_fields]),
    )


def build_keyed_runs(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Columns:
    """Build one block's run rows for the shuffle, salting later duplicates. `keys` are unsigned."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    limits = np.iinfo(np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), limits.max)
    max_doc_ids = np.full(len(encoded.dictionary), limits.min)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    np.maximum.at(max_doc_ids, codes, doc_ids)
    is_later = doc_ids > min_doc_ids[codes]
    status = np.select(
        [is_later, doc_ids < max_doc_ids[codes]], [_LATER, _FIRST], _ALONE
    )
    salted_keys = keys ^ mix64(
        mix64(~doc_ids.view(np.uint64)) + starts.astype(np.uint64)
    )
    return {
        "key": np.where(is_later, salted_keys, keys).view(np.int64),
        "doc_id": doc_ids,
        "start": starts,
        "count": counts,
        "standing": status,
    }


def filter_shared_runs(runs: DataFrame) -> DataFrame:
    """Filter the output of `build_keyed_runs` to runs that share a key with another run."""
    key_count = F.count("*").over(Window.partitionBy("key"))
    return runs.withColumn(
        "shared", (key_count > 1) | (F.col("standing") != _ALONE)
    ).filter("shared")


def flag_later_duplicates(runs: DataFrame, *content_cols: str) -> DataFrame:
    """Add `later` to keyed runs: true if a smaller `doc_id` has the same key and `content_cols`."""
    min_doc_id = F.min("doc_id").over(Window.partitionBy("key", *content_cols))
    return runs.withColumn(
        "later", (F.col("doc_id") > min_doc_id) | (F.col("standing") == _LATER)
    )


def group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Aggregate `runs` into one row per document. Row size is bounded by the document's length."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("count")
    return (
        runs.select("doc_id", packed.alias("run"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def unpack_runs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and count of every run in a block's `runs` column."""
    run_lists = block["runs"]
    rows = np.repeat(
        np.arange(len(run_lists)), run_lists.value_lengths().fill_null(0).to_numpy()
    )
    packed = run_lists.flatten().to_numpy()
    return rows, packed >> 32, packed & 0xFFFFFFFF
