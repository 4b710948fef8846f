"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are split into chunks. Each full chunk is its own sequence, and
the remainder becomes an item in a cutting-stock problem. The problem is solved on the histogram of
item lengths, which stays small at any scale. Each item is then assigned to a sequence by its rank
among items of the same length.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import stage
from tillflow.llm.cutting_stock import Plan, plan_bins
from tillflow.llm.tokenizing import ID_BYTES
from tillflow.operators.ordered import with_window_measures, preceding_sum
from tillflow.operators.series import explode_rows

_DOCUMENTS_PER_RANK_BUCKET = 100_000
_MIN_RANK_BUCKETS = 64


def pack(
    tokenized: DataFrame,
    capacity: int = 2048,
    size_classes: int = 256,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack the document `ids` returned by `tokenize` into sequences of `capacity` tokens.

    For planning, lengths are rounded up to one of `size_classes` equal steps, which adds half a
    step of padding per document on average. `size_classes` must divide `capacity`. Some length
    distributions pack poorly, e.g. when most documents fill just over half a sequence. If the
    planned padding fraction exceeds `max_padding`, items from the least-filled patterns are
    concatenated and split again at sequence boundaries.

    Returns one row per chunk: `doc_id`, `doc_tokens`, its `start` and `length` in the document, its
    `ids`, its `sequence_id` and its `offset` in that sequence. Sequences are numbered from 0 and
    filled contiguously from offset 0. Every token belongs to exactly one chunk.

    Chunks of equal length are ranked by a hash of `doc_id`, so the result is independent of
    partitioning. Rows without ids or `doc_id` are dropped. Empty input produces empty output.
    """
    if size_classes < 1 or capacity < 1 or capacity % size_classes:
        raise ValueError("size_classes must be a positive divisor of capacity")
    with_counts = tokenized.selectExpr(
        "doc_id", "ids", f"length(ids) DIV {ID_BYTES} AS doc_tokens"
    )
    documents = stage(with_counts.filter("doc_id IS NOT NULL AND doc_tokens > 0"))
    chunks = (
        documents.rows.select("doc_id", "doc_tokens")
        .withColumn(
            "start", F.explode(F.expr(f"sequence(0L, doc_tokens - 1, {capacity}L)"))
        )
        .withColumn(
            "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
        )
        .withColumn("size", F.ceil(F.col("length") / (capacity // size_classes)))
    )
    histogram = dict(chunks.groupBy("size").count().collect())
    plan, unassigned = _prune_underfilled_patterns(
        plan_bins(histogram, size_classes), size_classes, max_padding
    )
    placements = _build_placements(
        tokenized.sparkSession, plan, unassigned, size_classes
    )

    num_buckets = max(
        _MIN_RANK_BUCKETS, documents.stats["count"] // _DOCUMENTS_PER_RANK_BUCKET
    )
    bucketed = chunks.withColumn(
        "ranking", F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    )
    ranked = with_window_measures(
        bucketed,
        ["size"],
        ["ranking", "doc_id", "start"],
        1,
        rank=preceding_sum(F.lit(1)),
    )
    start, length, sequence_id, available = map(
        F.col, ("start", "length", "sequence_id", "room")
    )
    head = {
        "start": start,
        "length": F.least(length, available),
        "sequence_id": sequence_id,
    }
    overflow = {
        "start": start + available,
        "length": length - available,
        "sequence_id": sequence_id + 1,
    }
    assigned = (
        ranked.join(F.broadcast(placements), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "step", F.expr("first_step + ((rank - first_rank) DIV together) * stride")
        )
        .withColumn("sequence_id", F.expr(f"step DIV {size_classes}"))
        .withColumn(
            "room", capacity - F.col("step") % size_classes * (capacity // size_classes)
        )
        .select("doc_id", explode_rows([head, overflow]))
        .filter(length > 0)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("doc_id", "start")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    with_offsets = assigned.select(
        "doc_id", "start", "length", "sequence_id", offset.alias("offset")
    )
    return with_offsets.join(documents.rows, "doc_id").selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble the chunks returned by `pack` into training rows.

    Returns `sequence_id`, `ids` and the document start `offsets`. Sequences are padded to
    `capacity` unless their length is a power of two, since those batch well without padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    grouped = chunks.groupBy("sequence_id").agg(parts, F.sum("length").alias("length"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _prune_underfilled_patterns(
    plan: Plan, steps_per_bin: int, max_padding: float
) -> tuple[Plan, Counter]:
    """Return the fullest patterns within `max_padding`, and item counts by size for the rest."""

    def count_unused_steps(pattern: dict[int, int]) -> int:
        return steps_per_bin - sum(size * count for size, count in pattern.items())

    padding_budget = max_padding * steps_per_bin * sum(bins for _, bins in plan)
    pruned_plan, unassigned = [], Counter()
    for pattern, bins in sorted(plan, key=lambda entry: count_unused_steps(entry[0])):
        padding_budget -= count_unused_steps(pattern) * bins
        if padding_budget >= 0:
            pruned_plan.append((pattern, bins))
        else:
            unassigned.update({size: count * bins for size, count in pattern.items()})
    return pruned_plan, unassigned


def _build_placements(
    spark: SparkSession, plan: Plan, unassigned: Counter, steps_per_bin: int
) -> DataFrame:
    """Map each size and rank range to a position, in steps, within the concatenated sequences.

    Starting at `first_step`, a group of `together` items is placed every `stride` steps. The table
    is small because a plan has a few patterns per size class, each with few distinct sizes.
    """
    rows, next_rank, step = [], Counter(), 0

    def add_placement(size: int, num_items: int, group_size: int, stride: int) -> None:
        rows.append(
            (
                size,
                next_rank[size],
                next_rank[size] + num_items,
                step,
                group_size,
                stride,
            )
        )
        next_rank[size] += num_items

    for pattern, bins in plan:
        for size, count in pattern.items():
            add_placement(size, count * bins, count, steps_per_bin)
        step += bins * steps_per_bin
    for size, num_items in unassigned.items():
        add_placement(size, num_items, 1, size)
        step += num_items * size
    columns = "size first_rank end_rank first_step together stride".split()
    return spark.createDataFrame(rows, ", ".join(f"{name} long" for name in columns))
