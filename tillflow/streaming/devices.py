"""Streaming jobs for daily active devices, new device detection and visit sessionization."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import day_of, utc_day
from tillflow.operators.activity import LAUNCH_ORDER, with_log_date_and_hour
from tillflow.operators.decoding import decode, decode_and_validate
from tillflow.operators.series import union_by_name
from tillflow.session import ReportCallback, log_report
from tillflow.sources import files
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import EVENT, STARTUP
from tillflow.sources.table import Table, TableSpec
from tillflow.sources.warehouse import DAILY_ACTIVE
from tillflow.streaming.batches import (
    MicroBatch,
    foreach_valid_batch,
    foreach_result_batch,
)
from tillflow.streaming.runtime import (
    Job,
    JobConfig,
    replay,
    start_job,
    with_arrival_watermark,
)

DEVICE_HISTORY = "device_history"
NEW_DEVICES = TableSpec(
    "new_devices",
    "mid string, dt date, ts bigint, uid string, area string, os string, ch string",
    tracking="seq bigint",
    key=("mid",),
    version=("ts", "seq"),
    first_wins=True,
)
VISITS = TableSpec(
    "visits",
    "mid string, started_at timestamp, ended_at timestamp, launches bigint, events bigint",
    tracking="dt date",
    day="dt",
    key=("mid", "started_at"),
)

_BATCH_KEY_PREFIX = "batch "


def _state_key(*key_cols: str) -> Column:
    """Build the state key: `key_cols` for valid messages, a unique key for rejected ones."""
    device_key = F.concat_ws(" ", F.lit("device"), *key_cols)
    return F.when(F.col("reason").isNull(), device_key).otherwise(
        F.concat_ws(" ", "seq", "row_no")
    )


def _track_earliest_launches(launches_df: DataFrame, *key_cols: str) -> DataFrame:
    """Track each key's earliest launch in streaming state and emit it in every batch with that key.

    `news` is true if the launch arrived in this batch, `unseen` is true if the key is new, and
    `count` is the key's running row count. Partial aggregation reduces hot keys before the shuffle.
    """
    batch_time = F.col("batch_time")
    value_cols = [
        name for name in launches_df.columns if name not in (*LAUNCH_ORDER, *key_cols)
    ]
    state_df = (
        launches_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(F.struct(*LAUNCH_ORDER, batch_time, *value_cols)).alias("first"),
            F.min(batch_time).alias("since"),
            F.max(batch_time).alias("now"),
            F.count("*").alias("count"),
        )
    )
    flag_exprs = "first.batch_time = now AS news", "since = now AS unseen"
    return state_df.selectExpr(*key_cols, "first.*", "count", *flag_exprs)


def start_daily_active(
    spark: SparkSession,
    config: JobConfig,
    time_zone: str = "UTC",
    report: ReportCallback = log_report,
) -> Job:
    """Maintain the daily active table: the earliest launch per device and day in `time_zone`.

    Each day's devices are tracked in streaming state, so a batch never reads the table. A launch is
    upserted unless the state holds an earlier one, and the table keeps the earliest. Late launches
    therefore always count toward their own day, and backfills are honoured.

    The state never expires, because with a watermark Spark would scan all of it in every batch.
    To clear it, restart from a new checkpoint; the table remains correct.

    Each batch reports how many launches it received, how many were for devices not yet in the
    state for that day, and how many replaced a later launch.
    """
    table = Table(spark, config.output, DAILY_ACTIVE)

    def upsert_and_report(batch: MicroBatch) -> None:
        if batch.stats["unseen"] or batch.stats["earlier"]:
            source_flags = {"live": F.lit(True), "backfilled": F.lit(False)}
            table.upsert(batch.rows.filter(~is_batch_total).withColumns(source_flags))
        report(
            {
                "job": "daily_active",
                "batch": batch.number,
                "launches": batch.stats["messages"] - batch.stats["rejected"],
                "unseen": batch.stats["unseen"],
                "earlier": batch.stats["earlier"],
            }
        )

    # Also group every message under a per-batch key to get the batch's message count.
    batch_key = F.concat(F.lit(_BATCH_KEY_PREFIX), F.unix_millis(F.current_timestamp()))
    validated_df = with_log_date_and_hour(
        decode_and_validate(config.topics(spark, STARTUP), STARTUP), time_zone
    )
    state_keys = F.array(_state_key("log_date", "mid"), batch_key)
    is_batch_total = F.col("subject").startswith(_BATCH_KEY_PREFIX)
    is_device = ~is_batch_total & F.col("reason").isNull()
    updates_df = (
        _track_earliest_launches(
            validated_df.withColumn("subject", F.explode(state_keys)), "subject"
        )
        .filter("news")
        .withColumn("reason", F.when(~is_batch_total, F.col("reason")))
    )
    writer = foreach_valid_batch(
        updates_df,
        config,
        "daily_active",
        upsert_and_report,
        messages=F.sum(F.when(is_batch_total, F.col("count"))),
        unseen=F.count_if(is_device & F.col("unseen")),
        earlier=F.count_if(is_device & ~F.col("unseen")),
    )
    return start_job(spark, config, daily_active=writer.outputMode("update"))


def daily_active_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the startup topic and return the daily active table."""
    warehouse = replay(spark, data_dir, "topic_messages", start_daily_active)
    return Table(spark, warehouse, DAILY_ACTIVE).published()


def start_new_devices(
    spark: SparkSession, config: JobConfig, launch_history: DataFrame | None = None
) -> Job:
    """Register each previously unseen device with its first launch.

    Known devices are kept in streaming state, so batch cost doesn't grow with their number.
    `launch_history` seeds the state in the first batch and can be omitted on restart.
    """
    history_dir = f"{config.output}/{DEVICE_HISTORY}"
    files.make_folder(spark, history_dir)
    if launch_history is not None:
        launch_history.select("mid").dropna().distinct().write.mode("append").parquet(
            history_dir
        )
    table = Table(spark, config.output, NEW_DEVICES)

    def upsert_new_devices(batch: MicroBatch) -> None:
        table.upsert(batch.rows.withColumn("dt", day_of("ts")))

    # Treat a known device as a launch with a null timestamp, which sorts before any real launch.
    known_devices_df = spark.readStream.schema("mid string").parquet(history_dir)
    launches_df = union_by_name(
        [decode_and_validate(config.topics(spark, STARTUP), STARTUP), known_devices_df]
    )
    earliest_df = _track_earliest_launches(
        launches_df.withColumn("subject", _state_key("mid")), "subject"
    )
    new_devices_df = earliest_df.filter("news AND seq IS NOT NULL")
    writer = foreach_valid_batch(
        new_devices_df, config, "new_devices", upsert_new_devices
    )
    return start_job(spark, config, new_devices=writer.outputMode("update"))


def live_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the startup topic against the launch history and return the new devices."""
    start_fn = partial(
        start_new_devices, launch_history=read_input(spark, data_dir, "startup_logs")
    )
    return Table(
        spark, replay(spark, data_dir, "topic_messages", start_fn), NEW_DEVICES
    ).published()


def start_device_visits(
    spark: SparkSession, config: JobConfig, quiet_minutes: int = 30
) -> Job:
    """Sessionize each device's launches and events, writing a visit after `quiet_minutes` idle.

    Each task merges its own messages into sessions before the shuffle, which limits skew from hot
    devices.
    """
    config = config.in_whole_batches()
    table = Table(spark, config.output, VISITS)
    messages_df = config.topics(spark, STARTUP, EVENT)
    logs_df = decode(messages_df, ["mid"]).dropna(subset="mid")
    visits_df = (
        with_arrival_watermark(logs_df.select("mid", "topic", "arrived_at"), config)
        .groupBy("mid", F.session_window("arrived_at", f"{quiet_minutes} minutes"))
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            F.count_if(F.col("topic") == STARTUP).alias("launches"),
            F.count_if(F.col("topic") == EVENT).alias("events"),
        )
        .drop("session_window")
        .withColumn("dt", utc_day("started_at"))
    )
    writer = foreach_result_batch(
        visits_df, messages_df, config, "visits", lambda batch: table.upsert(batch.rows)
    )
    return start_job(spark, config, visits=writer)


def read_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the closed visits from the warehouse."""
    return Table(spark, warehouse, VISITS).published()


def live_device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the startup and event topics and return all visits."""
    return read_visits(
        spark, replay(spark, data_dir, "topic_messages", start_device_visits)
    )
