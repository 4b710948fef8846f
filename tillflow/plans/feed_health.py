"""Feed health reports: volume, late arrivals, schema drift and data loss in the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_MS, SECOND_US, interval_index, utc_day
from tillflow.functions.values import (
    money_total,
    parse_epoch_millis,
    parse_time,
    sum_or_zero,
)
from tillflow.operators.activity import DEVICE_DAY_KEY
from tillflow.operators.changes import DATABASE, resolve_target_topic
from tillflow.operators.decoding import with_rejection_reason
from tillflow.operators.joins import join_lookup
from tillflow.operators.json_objects import explode_json_fields
from tillflow.operators.logs import parse_log_requests
from tillflow.operators.ordered import compute_exact_quantiles
from tillflow.operators.orders import clean_lines, clean_orders, line_amount
from tillflow.operators.series import explode_rows, union_by_name
from tillflow.operators.versions import deduplicate_messages, earliest, latest
from tillflow.plans.records import read_launches
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import RECORD_TABLES, TOPIC_FIELDS
from tillflow.sources.scratch import Staged

# Bands for the arrival gap between a line and its order, with inclusive upper bounds in seconds.
GAP_BANDS = {"within_5s": 5, "within_1m": 60, "within_1h": 3600}


def _with_batch_start(messages: DataFrame, batch_seconds: int) -> DataFrame:
    batch_ms = batch_seconds * SECOND_MS
    start_ms = interval_index(F.unix_millis("arrived_at"), batch_ms) * batch_ms
    return messages.withColumn("batch_start", F.timestamp_millis(start_ms))


def dedup_batch_counts(
    spark: SparkSession, data_dir: str, batch_seconds: int = 3
) -> DataFrame:
    """Count the launches in each micro-batch at each stage of deduplication.

    `rows_in` counts all launches, `rows_unseen` those from devices not seen that day in an earlier
    batch, and `rows_kept` those left after deduplicating by device and day.
    """
    launches = _with_batch_start(read_launches(spark, data_dir), batch_seconds)
    first_batches = (
        launches.groupBy(*DEVICE_DAY_KEY, "batch_start")
        .count()
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.min("batch_start").alias("batch_start"),
            F.min_by("count", "batch_start").alias("unseen"),
        )
    )
    return (
        union_by_name(
            [launches.selectExpr("batch_start", "1 AS arrived"), first_batches]
        )
        .groupBy("batch_start")
        .agg(
            F.count("arrived").alias("rows_in"),
            sum_or_zero("unseen").alias("rows_unseen"),
            F.count("unseen").alias("rows_kept"),
        )
    )


def order_line_batch_match(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Join orders and lines that arrive in the same micro-batch, keeping unmatched rows.

    The batch is part of the join key, which reduces skew from hot order ids.
    """

    def read_batched(table: str, seq_alias: str, *columns: str) -> DataFrame:
        messages = _with_batch_start(read_input(spark, data_dir, table), batch_seconds)
        return deduplicate_messages(
            messages, "batch_start", *columns
        ).withColumnRenamed("seq", seq_alias)

    orders = read_batched("order_info", "order_seq", "id").withColumnRenamed(
        "id", "order_id"
    )
    lines = read_batched("order_detail", "line_seq", "id", "order_id")
    match_state = (
        F.when(F.col("line_seq").isNull(), "order_only")
        .when(F.col("order_seq").isNull(), "line_only")
        .otherwise("matched")
    )
    return orders.join(lines, ["batch_start", "order_id"], "full_outer").select(
        "order_seq",
        "line_seq",
        "batch_start",
        match_state.alias("state"),
        "order_id",
        F.col("id").alias("order_detail_id"),
    )


def sale_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival gaps between lines and orders, and the loss from a one-hour window."""
    orders = earliest(
        read_input(spark, data_dir, "order_info").dropna(subset="id"), ["id"]
    )
    lines = earliest(clean_lines(read_input(spark, data_dir, "order_detail")), ["id"])
    order_arrivals = orders.selectExpr("id AS order_id", "arrived_at AS ordered_at")
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("ordered_at")
    band = F.when(delay_us.isNull(), "no_order")
    for name, max_seconds in GAP_BANDS.items():
        band = band.when(F.abs(delay_us) <= max_seconds * SECOND_US, name)
    return (
        join_lookup(lines, order_arrivals, "order_id")
        .groupBy(
            utc_day("arrived_at").alias("dt"), band.otherwise("lost").alias("band")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(delay_us < 0).alias("line_first"),
            money_total(line_amount()).alias("amount"),
        )
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily active devices and order amount at end of day with their final values."""
    devices = (
        read_launches(spark, data_dir)
        .groupBy(F.col("log_date").alias("dt"), "mid")
        .agg(
            F.bool_or(utc_day("arrived_at") <= F.col("log_date")).alias(
                "device_in_time"
            )
        )
    )

    # One version per order and arrival date is enough to reconstruct each end-of-day snapshot.
    versions = clean_orders(read_input(spark, data_dir, "order_info"))
    daily_versions = latest(
        versions.withColumn("since", utc_day("arrived_at")), ["id", "since"]
    )
    history_window = Window.partitionBy("id").orderBy("since")
    effective_versions = daily_versions.select(
        "since",
        F.lead("since").over(history_window).alias("until"),
        F.max_by("create_date", "seq").over(history_window).alias("dt"),
        F.max_by("total_amount", "seq").over(history_window).alias("amount"),
    )
    is_final = F.col("until").isNull()
    valid_at_close = (F.col("since") <= F.col("dt")) & (
        is_final | (F.col("until") > F.col("dt"))
    )
    orders = effective_versions.select(
        "dt", "amount", is_final.alias("final"), valid_at_close.alias("at_close")
    )

    return (
        union_by_name([devices, orders])
        .groupBy("dt")
        .agg(
            F.count_if("device_in_time").alias("dau_at_close"),
            F.count("device_in_time").alias("dau_final"),
            money_total(F.when(F.col("at_close"), F.col("amount"))).alias(
                "amount_at_close"
            ),
            money_total(F.when(F.col("final"), F.col("amount"))).alias("amount_final"),
            F.count_if("final").alias("orders"),
        )
        .filter("dau_final > 0 OR orders > 0")
        .drop("orders")
    )


def _extract_quality_fields(
    records: DataFrame, fields: list[str], late_seconds: int
) -> DataFrame:
    """Project each record to its data quality fields and a 128-bit content hash."""
    event_times = {
        "ts": F.timestamp_millis("ts"),
        "create_time": parse_time("create_time"),
    }
    is_late = F.lit(None)
    for field in event_times.keys() & fields:
        delay_us = F.unix_micros("arrived_at") - F.unix_micros(event_times[field])
        is_late = (delay_us > late_seconds * SECOND_US).eqNullSafe(True)
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_inputs = [*fields, *map(F.isnull, fields)]
    return records.select(
        "seq",
        utc_day("arrived_at").alias("dt"),
        F.isnull(fields[0]).alias("keyless"),
        is_late.cast("int").alias("late"),
        *(
            F.xxhash64(F.lit(salt), *hash_inputs).alias(f"digest_{salt}")
            for salt in (1, 2)
        ),
    )


def feed_quality_daily(
    spark: SparkSession, data_dir: str, late_seconds: int = 300
) -> DataFrame:
    """Report volume, redeliveries, resends, missing keys and late records per feed and day."""
    deliveries = union_by_name(
        read_input(spark, data_dir, table)
        .transform(_extract_quality_fields, TOPIC_FIELDS[topic], late_seconds)
        .withColumn("feed", F.lit(table))
        for topic, table in RECORD_TABLES.items()
    )
    # Group each delivery by both `seq` and content hash in a single pass. A message counts as a
    # resend if an earlier message has the same content.
    by_seq = {"is_message": True, "key_1": F.col("seq"), "key_2": F.col("seq")}
    by_content = {
        "is_message": False,
        "key_1": F.col("digest_1"),
        "key_2": F.col("digest_2"),
    }
    first_values = (
        F.min_by(name, "seq").alias(name) for name in ("dt", "keyless", "late")
    )
    is_message = F.col("is_message")
    return (
        deliveries.select("*", explode_rows([by_seq, by_content]))
        .groupBy("feed", *by_seq)
        .agg(F.count("*").alias("count"), *first_values)
        .groupBy("feed", "dt")
        .agg(
            F.sum(F.when(is_message, F.col("count"))).alias("deliveries"),
            F.count_if(is_message).alias("messages"),
            (F.count_if(is_message) - F.count_if(~is_message)).alias("resent"),
            F.count_if(is_message & F.col("keyless")).alias("missing_key"),
            F.sum(F.when(is_message, F.col("late"))).alias("late"),
        )
    )


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and their types per topic and day, flagging first appearances."""
    counts = Staged(
        explode_json_fields(read_input(spark, data_dir, "topic_messages"), "payload")
        .withColumns({"dt": utc_day("arrived_at"), "field_name": F.col("member")})
        .groupBy("topic", "dt", "field_name", "kind")
        .agg(F.count("*").alias("messages"))
    ).rows
    totals = counts.filter("kind IS NULL").selectExpr(
        "topic", "dt", "messages AS total"
    )
    first_seen = F.min("dt").over(Window.partitionBy("topic", "field_name", "kind"))
    return (
        join_lookup(counts.filter("kind IS NOT NULL"), totals, ["topic", "dt"], "inner")
        .withColumns(
            {
                "share": F.col("messages") / F.col("total"),
                "is_new": first_seen == F.col("dt"),
            }
        )
        .drop("total")
    )


def rejected_messages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined messages by topic, day and reason, with the first `seq` as an example."""
    messages = read_input(spark, data_dir, "topic_messages")
    with_reasons = with_rejection_reason(
        messages.filter(F.col("topic").isin(*TOPIC_FIELDS))
    )
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "dt"))
    return (
        with_reasons.groupBy("topic", utc_day("arrived_at").alias("dt"), "reason")
        .agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))
        .withColumn("share", F.col("messages") / daily_total)
        .dropna(subset="reason")
    )


def change_volume_audit(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Report daily change log volume by source and type, flagging what the router publishes."""
    group_cols = ["dt", "entry_type", "source_db", "source_table", "change_type"]
    return (
        read_input(spark, data_dir, "change_entries")
        .withColumn("dt", utc_day("arrived_at"))
        .groupBy(*group_cols, "seq", F.array_size("row_changes").alias("rows"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("entries"),
            sum_or_zero("rows").alias("changed_rows"),
        )
        .withColumn("routed", resolve_target_topic(database).isNotNull())
    )


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's min, median and max clock offset (client minus collector time)."""
    offset_ms = parse_epoch_millis("client_time") - F.unix_millis("received_at")
    requests = read_input(spark, data_dir, "log_requests").withColumn(
        "offset", offset_ms
    )
    offsets = parse_log_requests(requests).select("record.mid", "offset").dropna()
    return compute_exact_quantiles(offsets, ["mid"], "offset", 2).selectExpr(
        "mid",
        "size AS requests",
        "least AS min_offset_ms",
        "cuts[0] AS median_offset_ms",
        "greatest AS max_offset_ms",
    )
