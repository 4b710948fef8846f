"""Backfill the streaming jobs' tables from historical records, and compact the event archive.

Each backfill uses the same table and layout as its streaming job and preserves that job's rows.
The rebuilt rows are committed atomically, so an interrupted or repeated run leaves a complete table.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import DAY_MS, day_of, day_start_millis, utc_day
from tillflow.functions.values import mask_phone
from tillflow.operators.activity import (
    filter_new_or_earlier_launches,
    get_first_daily_launches,
)
from tillflow.operators.alerts import CouponRule, coupon_alerts, stage_candidate_events
from tillflow.operators.decoding import get_rejection_reason
from tillflow.operators.joins import is_hot_key
from tillflow.operators.versions import latest
from tillflow.plans.records import (
    read_events,
    read_launches,
    read_orders,
    read_sales_with_buyers,
)
from tillflow.session import run_concurrently, warehouse_dir
from tillflow.sources.history import backfill, mark_as_history
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import INPUT_SCHEMAS, NEW_ORDER
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table, TableSpec, store
from tillflow.sources.warehouse import COUPON_ALERTS, DAILY_ACTIVE, ORDERS, SALES

REJECTED_ORDERS = TableSpec(
    "quarantine/order_backfill", f"{INPUT_SCHEMAS['order_info']}, reason string"
)
EVENT_ARCHIVE = TableSpec(
    "event_archive", f"{INPUT_SCHEMAS['event_logs']}, dt date", day="dt", key=("seq",)
)


def daily_active_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Backfill the daily active table for days with launches, leaving other days unchanged.

    If `first_day` or `last_day` is given, backfill exactly that date range instead.
    """
    launches = read_launches(spark, data_dir, time_zone)
    date_filter = None
    if first_day or last_day:
        start = first_day or date.min
        end = last_day or date.max
        date_filter = F.col("log_date").between(start.isoformat(), end.isoformat())
        # Padded to cover any time zone. Unlike the date filter, this is pushed down to the scan.
        ts_filter = F.col("ts").between(
            day_start_millis(start) - DAY_MS, day_start_millis(end) + 2 * DAY_MS
        )
        launches = launches.filter(ts_filter & date_filter)
    return backfill(
        get_first_daily_launches(launches), DAILY_ACTIVE, output, date_filter
    ).published()


def insert_new_daily_devices(table: Table, launches: DataFrame) -> DataFrame:
    """Insert the (day, device) rows missing from the daily active `table`, and return them.

    Existing rows are not updated, so inserting the same `launches` again is a no-op.
    """
    days = [row.log_date for row in launches.select("log_date").distinct().collect()]
    new_devices = Staged(
        filter_new_or_earlier_launches(
            get_first_daily_launches(launches), table.versions(days)
        ).filter("unseen")
    )
    table.upsert(mark_as_history(new_devices.rows))
    return new_devices.rows


def daily_active_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_until: datetime = datetime(2024, 2, 15, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Load the launches that arrived at or after `loaded_until`, and return the inserted devices.

    If the daily active table doesn't exist yet, it is first initialised from earlier arrivals.
    """
    launches = read_launches(spark, data_dir)
    is_new = F.col("arrived_at") >= F.lit(loaded_until)
    table = Table(spark, warehouse_dir(spark, output), DAILY_ACTIVE)
    if not table.days():
        table.replace(
            mark_as_history(get_first_daily_launches(launches.filter(~is_new)))
        )
    new_devices = insert_new_daily_devices(table, launches.filter(is_new))
    return new_devices.select("log_date", "mid", "uid", "log_hour", "ts")


def order_store_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the order table, and quarantine rows without an ID or a creation time."""
    output = warehouse_dir(spark, output)
    rejected_orders = (
        read_input(spark, data_dir, "order_info")
        .withColumns(
            {
                "reason": get_rejection_reason(NEW_ORDER),
                "consignee_tel": mask_phone("consignee_tel"),
            }
        )
        .dropna(subset="reason")
    )
    orders, _ = run_concurrently(
        spark,
        lambda: backfill(read_orders(spark, data_dir), ORDERS, output),
        lambda: store(rejected_orders, REJECTED_ORDERS, output),
    )
    return orders.published()


def coupon_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: CouponRule = CouponRule(),
) -> DataFrame:
    """Backfill the alert table by event time, so late events land in the correct windows."""
    with stage_candidate_events(
        read_events(spark, data_dir), rule.min_accounts
    ) as events:
        return backfill(
            coupon_alerts(events.rows, rule), COUPON_ALERTS, output
        ).published()


def sale_detail_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill sales with current buyer data, including lines too late for the stream join."""
    return backfill(read_sales_with_buyers(spark, data_dir), SALES, output).published()


def event_archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and compact events into event-date partitions, and return daily statistics.

    A single range shuffle on day and `seq` both co-locates duplicates and sets the file layout. A
    separate deduplication shuffle runs first only if one message's duplicates would overload a task.

    The new archive replaces the old one only after its row counts are validated against the input.
    """
    events = read_events(spark, data_dir).withColumn("dt", day_of("ts"))
    # Each message is expected on one day only, so a `seq` in two partitions fails validation.
    messages = events.groupBy("seq").agg(
        F.min("dt").alias("dt"), F.count("*").alias("copies")
    )
    staged_counts = Staged(
        messages.groupBy("dt").agg(
            F.sum("copies").alias("deliveries"),
            F.count("seq").alias("expected"),
            F.max("copies").alias("most_copies"),
        ),
        flooded=is_hot_key(spark, F.max("most_copies"), F.sum("deliveries")),
    )
    input_counts = staged_counts.rows
    prepartitioned = not staged_counts.stats["flooded"]
    if prepartitioned:
        events = events.repartitionByRange("dt", "seq")

    def check_counts(written: DataFrame) -> None:
        joined_counts = (
            written.groupBy("dt").count().join(input_counts, "dt", "full_outer")
        )
        if mismatch := joined_counts.filter(
            ~F.col("count").eqNullSafe(F.col("expected"))
        ).first():
            raise RuntimeError(
                f"The compacted archive differs from the input: {mismatch}"
            )

    archive = Table(spark, warehouse_dir(spark, output), EVENT_ARCHIVE)
    archive.replace(
        latest(events, ["dt", "seq"]), check=check_counts, arranged=prepartitioned
    )
    archive_stats = (
        archive.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("events"),
            F.count_if(utc_day("arrived_at") != F.col("dt")).alias("moved_in"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
    duplicates_removed = (F.col("deliveries") - F.col("events")).alias(
        "repeats_removed"
    )
    daily_stats = archive_stats.join(input_counts, "dt")
    return daily_stats.select(
        "dt", "events", duplicates_removed, "moved_in", "min_ts", "max_ts"
    )
