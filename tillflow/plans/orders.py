"""Order reports: status transitions, net amounts, splits, reconciliation and hourly anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_US
from tillflow.functions.values import (
    money_total,
    parse_amount,
    parse_time_day,
    sum_or_zero,
)
from tillflow.operators.changes import DATABASE, DELETE, INSERT, extract_order_changes
from tillflow.operators.graph import find_roots
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import previous_value, with_window_measures
from tillflow.operators.orders import CANCELLED, REFUNDED, line_amount
from tillflow.operators.series import fill_missing_hours
from tillflow.plans.records import read_lines, read_orders
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import Staged

_ENTRIES_PER_BUCKET = 1 << 20


def order_status_transitions(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Count order status transitions, with the mean and max time spent in the previous status."""
    entries = read_input(spark, data_dir, "change_entries")
    changes = extract_order_changes(entries, "order_status", database=database)
    row_images = changes.filter(
        (F.col("change_type") != DELETE) & F.col("order_status").isNotNull()
    )
    window_args = {
        "key": ["id"],
        "order": ["seq", "row_no"],
        "stretch": _ENTRIES_PER_BUCKET,
    }
    status = F.col("order_status")
    status_changed = ~status.eqNullSafe(F.col("before"))
    status_starts = with_window_measures(
        row_images.distinct(), **window_args, before=previous_value(status)
    ).filter(status_changed)
    transitions = with_window_measures(
        Staged(status_starts).rows,
        **window_args,
        since=previous_value(F.col("arrived_at")),
    )
    duration_us = (F.unix_micros("arrived_at") - F.unix_micros("since")).cast(
        "decimal(20,0)"
    )
    return (
        transitions.dropna(subset="before")
        .groupBy(F.col("before").alias("from_status"), status.alias("to_status"))
        .agg(
            F.count("*").alias("moves"),
            (F.sum(duration_us).cast("double") / F.count("*") / SECOND_US).alias(
                "mean_seconds"
            ),
            (F.max(duration_us).cast("double") / SECOND_US).alias("max_seconds"),
        )
    )


def net_order_amount_daily(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Compute daily order amounts, gross and net of cancellations, refunds and deletions.

    The order topic carries only inserts, so the dashboard's amount doesn't reflect these changes.
    """
    entries = read_input(spark, data_dir, "change_entries")
    changes = extract_order_changes(
        entries, "order_status", "create_time", "total_amount", database=database
    )
    log_position = F.struct("seq", "row_no")
    is_valid_insert = (F.col("change_type") == INSERT) & F.col("dt").isNotNull()
    is_reversal = (F.col("change_type") == DELETE) | F.col("order_status").isin(
        CANCELLED, REFUNDED
    )
    orders = (
        changes.withColumns(
            {
                "dt": parse_time_day("create_time"),
                "amount": parse_amount("total_amount"),
            }
        )
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct("dt", "amount"), F.when(is_valid_insert, log_position)
            ).alias("placed"),
            F.max_by(is_reversal.eqNullSafe(True), log_position).alias("lost"),
        )
        .select("placed.*", "lost")
        .dropna(subset="dt")
    )
    return orders.groupBy("dt").agg(
        F.count("*").alias("order_count"),
        money_total("amount").alias("gross_amount"),
        F.count_if("lost").alias("lost_orders"),
        money_total(F.when(~F.col("lost"), F.col("amount"))).alias("net_amount"),
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with no lines, invalid amounts or mismatched totals, and orphaned lines."""
    orders = read_orders(spark, data_dir).selectExpr(
        "id AS order_id", "total_amount", "true known"
    )
    line_totals = (
        read_lines(spark, data_dir)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count(line_amount()).alias("readable"),
            sum_or_zero(line_amount()).alias("lines_amount"),
        )
    )
    order_total = F.col("total_amount")
    line_count = F.col("line_count")
    discrepancy = (
        F.when(F.col("known").isNull(), "no_order")
        .when(line_count.isNull(), "no_lines")
        .when(order_total.isNull() | (F.col("readable") < line_count), "unreadable")
        .when(order_total != F.col("lines_amount"), "mismatch")
    )
    return (
        orders.join(line_totals, "order_id", "full_outer")
        .select(
            "order_id",
            discrepancy.alias("problem"),
            F.coalesce(line_count, F.lit(0)).alias("line_count"),
            F.coalesce("lines_amount", F.lit(0)).cast("double").alias("lines_amount"),
            order_total.cast("double"),
        )
        .dropna(subset="problem")
    )


def split_order_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to its root order and add the order count and total amount per root.

    If an order's parent chain contains a cycle, its root and totals are null.
    """
    orders = Staged(
        read_orders(spark, data_dir).selectExpr(
            "id AS node", "parent_order_id AS parent", "total_amount"
        )
    ).rows
    with_child_flag = join_lookup(
        orders, orders.selectExpr("node AS parent", "true AS is_child"), "parent"
    )
    roots = find_roots(with_child_flag.filter("is_child").select("node", "parent"))
    with_roots = Staged(
        with_child_flag.join(roots, "node", "left").selectExpr(
            "node AS order_id",
            "if(is_child, root, node) AS root_id",
            "CAST(if(is_child, depth, 0) AS int) AS depth",
            "total_amount",
        )
    ).rows
    root_totals = with_roots.groupBy("root_id").agg(
        F.count("*").alias("family_orders"),
        money_total("total_amount").alias("family_amount"),
    )
    return join_lookup(with_roots.drop("total_amount"), root_totals, "root_id")


def hourly_order_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Flag hourly order counts more than `threshold` MADs from the median for that hour of day.

    The median and MAD (median absolute deviation) are computed over all days and are robust to
    the outliers being detected. The MAD is floored at 1 for scoring.
    """
    counts = (
        read_orders(spark, data_dir)
        .groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour"))
        .agg(F.count("*").alias("order_count"))
    )
    hour_window = Window.partitionBy("hour")
    deviation = F.col("order_count") - F.col("usual")
    return (
        fill_missing_hours(counts, ["dt"], "order_count")
        .withColumn("usual", F.median("order_count").over(hour_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .withColumn("unusual", F.abs("score") > threshold)
    )
