"""Approximate aggregations using bounded-size sketches, for metrics costly to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import day_start_millis
from tillflow.operators.bloom import build_bloom_filter, with_bloom_membership
from tillflow.operators.joins import join_lookup
from tillflow.operators.series import explode_rows
from tillflow.plans.records import read_events, read_launches, read_orders
from tillflow.sources.scratch import Staged
from tillflow.sources.table import TableSpec, store

DEVICE_SKETCHES = TableSpec("device_sketches", "dt date, sketch binary", key=("dt",))
SEEN_DEVICES = TableSpec(
    "seen_devices", "word bigint, bits bigint, words bigint", key=("word",)
)

# 2^14 registers take at most 16 KB a day, and have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def estimate_rolling_devices(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate distinct devices in each trailing `span_days` window by merging daily sketches."""
    date_window = Window.orderBy(F.unix_date("dt"))
    merged = sketches.withColumns(
        {
            f"span_{days}": F.hll_union_agg("sketch").over(
                date_window.rangeBetween(1 - days, 0)
            )
            for days in spans
        }
    )
    rows = (
        {"span_days": days, "devices": F.hll_sketch_estimate(f"span_{days}")}
        for days in spans
    )
    return merged.select("dt", explode_rows(rows))


def approx_active_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spans: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate rolling active device counts."""
    # Hash first: the sketch skips empty strings, which are valid device ids.
    sketch = F.hll_sketch_agg(F.xxhash64("mid"), _SKETCH_PRECISION)
    launches_by_day = read_launches(spark, data_dir).groupBy(
        F.col("log_date").alias("dt")
    )
    sketch_table = store(
        launches_by_day.agg(sketch.alias("sketch")), DEVICE_SKETCHES, output
    )
    return estimate_rolling_devices(sketch_table.read(), spans)


def approx_order_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily order amount percentiles, with a relative rank error of at most 1/10,000."""
    quantiles = F.percentile_approx(
        "total_amount", [pct / 100 for pct in percents], 10_000
    )
    order_count = F.col("order_count")
    return (
        read_orders(spark, data_dir)
        .dropna(subset="total_amount")
        .groupBy(F.col("create_date").alias("dt"))
        .agg(
            F.count("*").alias("order_count"),
            quantiles.cast("array<double>").alias("amounts"),
        )
        .select(
            "dt",
            explode_rows(
                {
                    "pct": pct,
                    "order_count": order_count,
                    "amount": F.get("amounts", index),
                }
                for index, pct in enumerate(percents)
            ),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the devices, accounts and products with at least `share` of all events, in one pass.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its row count. It is
    sized to keep the error within `share` / 8, so a threshold of 0.75 * `share` includes every
    heavy hitter and excludes values below `share` / 2. Per-task sketches are merged into as many
    groups as there are shuffle partitions, then counts are summed by value, preserving that bound.
    """
    dimensions = ["mid", "uid", "itemid"]
    num_counters = math.ceil(28 / share)
    group_id = F.spark_partition_id() % int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sketch_sql = f"approx_top_k({{0}}, {num_counters}, {num_counters}) FILTER (WHERE {{0}} IS NOT NULL)"
    summary_aggs = (
        F.struct(
            F.count(name).alias("total"), F.expr(sketch_sql.format(name)).alias("top")
        ).alias(name)
        for name in dimensions
    )
    grouped = (
        read_events(spark, data_dir)
        .select(*dimensions, group_id.alias("group"))
        .groupBy("group")
    )
    rows = explode_rows(
        {"dimension": name, "summary": F.col(name)} for name in dimensions
    )
    partial_summaries = Staged(grouped.agg(*summary_aggs).select(rows)).rows
    totals = partial_summaries.groupBy("dimension").agg(
        F.sum("summary.total").alias("total")
    )
    counts = (
        partial_summaries.select(
            "dimension", F.inline("summary.top").alias("value", "events")
        )
        .groupBy("dimension", "value")
        .agg(F.sum("events").alias("events"))
    )
    is_heavy_hitter = F.col("events") >= F.col("total") * share * 0.75
    return (
        join_lookup(counts, totals, "dimension").filter(is_heavy_hitter).drop("total")
    )


def approx_seen_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2024, 2, 15),
) -> DataFrame:
    """Flag devices active on or after `since` that were probably seen before that date.

    Membership is tested against a stored Bloom filter built from the earlier launches.
    """
    launches = read_launches(spark, data_dir)
    is_recent = F.col("ts") >= day_start_millis(since)
    bloom_filter = store(
        build_bloom_filter(launches.filter(~is_recent), "mid"), SEEN_DEVICES, output
    ).read()
    recent_devices = launches.filter(is_recent).select("mid").distinct()
    return with_bloom_membership(recent_devices, "mid", bloom_filter, "probably_seen")
