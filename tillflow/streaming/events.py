"""Streaming jobs on the event topic: coupon abuse, coupon conversion and trending products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_MS, SECOND_US, interval_index, utc_day
from tillflow.operators.alerts import CouponRule, coupon_alerts, stage_candidate_events
from tillflow.operators.decoding import decode, decode_and_validate
from tillflow.operators.joins import join_as_of
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import get_top_n_per_key
from tillflow.sources.schemas import COUPON, EVENT, NEW_ORDER, VIEW
from tillflow.sources.table import Table, TableSpec
from tillflow.sources.warehouse import COUPON_ALERTS
from tillflow.streaming.batches import MicroBatch, foreach_result_batch
from tillflow.streaming.holding import ClosedInterval, foreach_closed_interval
from tillflow.streaming.runtime import (
    Job,
    JobConfig,
    replay,
    start_job,
    with_arrival_watermark,
)

COUPON_CONVERSIONS = TableSpec(
    "coupon_conversions",
    "claim_seq bigint, uid string, mid string, order_id string, wait_ms bigint",
    tracking="dt date",
    day="dt",
    key=("claim_seq",),
)
TRENDING_ITEMS = TableSpec(
    "trending_items",
    "window_end timestamp, place int, itemid string, views bigint",
    tracking="dt date",
    day="dt",
    key=("window_end", "place"),
)


def start_coupon_alerts(
    spark: SparkSession, config: JobConfig, rule: CouponRule = CouponRule()
) -> Job:
    """Store an alert for each device and minute in which `rule` fires, using arrival-time windows.

    A single product view suppresses the alert, so a window is evaluated as soon as it closes and no
    earlier. A later window in the same minute replaces the alert. Only claims are aggregated for
    all devices; other events are fetched only for devices with enough claiming accounts.
    """
    config = config.in_whole_batches()
    table = Table(spark, config.output, COUPON_ALERTS)

    def upsert_alerts(interval: ClosedInterval) -> None:
        events_df = interval.messages.withColumn("ts", F.unix_millis("arrived_at"))
        in_interval = F.col("ts").between(interval.start_ms + 1, interval.end_ms)
        with stage_candidate_events(
            events_df, rule.min_accounts, "arrived_at"
        ) as candidates:
            if candidates.stats["count"]:
                alerts_df = coupon_alerts(
                    candidates.rows, rule, ["arrived_at", "seq"], interval.end_ms
                )
                table.upsert(
                    alerts_df.filter(in_interval).withColumn("live", F.lit(True))
                )

    validated_df = decode_and_validate(
        config.topics(spark, EVENT), EVENT, ["uid", "evid", "itemid"]
    ).drop("ts")
    window_args = rule.slide_seconds, rule.window_seconds
    writer = foreach_closed_interval(
        validated_df, config, "coupon_alerts", *window_args, upsert_alerts
    )
    return start_job(spark, config, coupon_alerts=writer)


def coupon_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event topic and return the stored alerts."""
    warehouse = replay(spark, data_dir, "topic_messages", start_coupon_alerts)
    return Table(spark, warehouse, COUPON_ALERTS).published()


def start_coupon_conversion(
    spark: SparkSession,
    config: JobConfig,
    wait_seconds: int = 3600,
    step_seconds: int = 900,
) -> Job:
    """Store each coupon claim with the account's first order within `wait_seconds`, if any.

    Every `step_seconds`, claims whose conversion window has expired are finalized and evicted. A
    stream-stream join would match all of the account's orders; the as-of join finds only the next.
    """
    config = config.in_whole_batches()
    table = Table(spark, config.output, COUPON_CONVERSIONS)

    def upsert_conversions(interval: ClosedInterval) -> None:
        deadline_ms = F.unix_millis("arrived_at") + wait_seconds * SECOND_MS
        is_order = F.col("order_id").isNotNull()
        is_due_claim = ~is_order & deadline_ms.between(
            interval.start_ms, interval.end_ms - 1
        )
        claims_df = interval.messages.filter(is_due_claim).drop("order_id")
        orders_df = interval.messages.filter(is_order).drop("mid")
        elapsed_us = F.unix_micros("found.arrived_at") - F.unix_micros("arrived_at")
        is_converted = elapsed_us <= wait_seconds * SECOND_US
        conversions_df = join_as_of(
            claims_df, orders_df, "uid", "arrived_at", "arrived_at", forward=True
        ).select(
            F.col("seq").alias("claim_seq"),
            "uid",
            "mid",
            F.when(is_converted, F.col("found.order_id")).alias("order_id"),
            F.when(
                is_converted, interval_index(elapsed_us, SECOND_US // SECOND_MS)
            ).alias("wait_ms"),
            utc_day("arrived_at").alias("dt"),
        )
        table.upsert(conversions_df)

    messages_df = config.topics(spark, EVENT, NEW_ORDER)
    claims_df = (
        decode(messages_df.filter(F.col("topic") == EVENT), ["evid", "uid", "mid"])
        .filter((F.col("evid") == COUPON) & F.col("uid").isNotNull())
        .select("topic", "seq", "row_no", "arrived_at", "uid", "mid")
    )
    orders_df = (
        decode_and_validate(messages_df, NEW_ORDER, ["user_id"])
        .withColumnsRenamed({"user_id": "uid", "id": "order_id"})
        .drop("create_time")
    )
    combined_df = union_by_name([claims_df, orders_df])
    writer = foreach_closed_interval(
        combined_df,
        config,
        "coupon_conversions",
        step_seconds,
        wait_seconds,
        upsert_conversions,
    )
    return start_job(spark, config, coupon_conversions=writer)


def live_coupon_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event and order topics and return the outcome of every claim."""
    warehouse = replay(spark, data_dir, "topic_messages", start_coupon_conversion)
    return Table(spark, warehouse, COUPON_CONVERSIONS).published()


def start_trending_items(
    spark: SparkSession,
    config: JobConfig,
    places: int = 5,
    window_minutes: int = 60,
    refresh_minutes: int = 5,
) -> Job:
    """Store the top `places` products by view count as each sliding window closes."""
    config = config.in_whole_batches()
    table = Table(spark, config.output, TRENDING_ITEMS)

    def upsert_top_items(batch: MicroBatch) -> None:
        top_items_df = get_top_n_per_key(
            batch.rows, ["window_end"], [F.desc("views"), F.asc("itemid")], places
        )
        table.upsert(top_items_df.withColumn("dt", utc_day("window_end")))

    messages_df = config.topics(spark, EVENT)
    events_df = decode(messages_df, ["evid", "itemid"])
    views_df = events_df.filter((F.col("evid") == VIEW) & F.col("itemid").isNotNull())
    window = F.window(
        "arrived_at", f"{window_minutes} minutes", f"{refresh_minutes} minutes"
    )
    view_counts_df = (
        with_arrival_watermark(views_df.select("arrived_at", "itemid"), config)
        .groupBy(window, "itemid")
        .agg(F.count("*").alias("views"))
        .select(F.col("window.end").alias("window_end"), "itemid", "views")
    )
    writer = foreach_result_batch(
        view_counts_df, messages_df, config, "trending_items", upsert_top_items
    )
    return start_job(spark, config, trending_items=writer)


def live_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event topic and return the ranking for every window."""
    warehouse = replay(spark, data_dir, "topic_messages", start_trending_items)
    return Table(spark, warehouse, TRENDING_ITEMS).published()
