"""Ingestion jobs: collect app logs, route database changes and decode topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.entries import to_non_null_map, to_sorted_entries
from tillflow.functions.json_text import protect_numbers, restore_numbers
from tillflow.functions.times import day_of, utc_day
from tillflow.functions.values import parse_epoch_millis
from tillflow.operators.changes import DATABASE, route_changes
from tillflow.operators.decoding import MALFORMED, decode
from tillflow.operators.logs import REJECTED, route_logs
from tillflow.operators.series import union_by_name
from tillflow.sources.feeds import write_files, write_topics
from tillflow.sources.inputs import input_path
from tillflow.sources.schemas import (
    EVENT,
    INPUT_SCHEMAS,
    RECORD_TABLES,
    STARTUP,
    TOPIC_FIELDS,
)
from tillflow.sources.table import Table
from tillflow.sources.warehouse import build_quarantine_spec
from tillflow.streaming.batches import upserts
from tillflow.streaming.runtime import (
    Job,
    JobConfig,
    replay,
    start_in_stages,
    start_job,
)

# Warehouse subdirectories. Each publisher has its own, since a directory supports only one writer.
LOG_TOPICS = "log_topics"
CHANGE_TOPICS = "change_topics"
LOG_ARCHIVE = "log_archive"

DECODE_QUARANTINE = build_quarantine_spec("decode")


def read_published_messages(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Read all messages published to the topics in `topics_dir`."""
    return spark.read.schema(INPUT_SCHEMAS["topic_messages"]).parquet(topics_dir)


def start_log_collector(
    spark: SparkSession, config: JobConfig, topics: str | None = None
) -> Job:
    """Add the receive timestamp to app logs, publish them to `topics` and archive them by day.

    Requests that can't be parsed are quarantined on the `rejected` topic with their raw body.
    The archive reads from the topics, so each request is parsed once and both hold the same text.
    """
    topics = topics or f"{config.output}/{LOG_TOPICS}"

    def start_publisher(spark: SparkSession, config: JobConfig) -> Job:
        logs_df = route_logs(config.feed(spark, "log_requests"))
        return start_job(
            spark, config, log_topics=write_topics(logs_df, topics, config.kafka)
        )

    return start_in_stages(
        spark, [(start_publisher, config)], [(_start_archive, config.reading(topics))]
    )


def _start_archive(spark: SparkSession, config: JobConfig) -> Job:
    logs_df = config.topics(spark, STARTUP, EVENT)
    lines_df = logs_df.select("payload", utc_day("arrived_at").alias("dt"))
    writer = write_files(lines_df, f"{config.output}/{LOG_ARCHIVE}", "dt", "text")
    return start_job(spark, config, log_archive=writer)


def log_collect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the collector's requests and summarize the message published for each."""
    warehouse = replay(spark, data_dir, "log_requests", start_log_collector)
    ts = F.try_element_at("log", F.lit("ts")).cast("bigint")
    payload_map = F.from_json(protect_numbers(F.col("payload")), "map<string,string>")
    return (
        read_published_messages(spark, f"{warehouse}/{LOG_TOPICS}")
        .withColumn("payload", F.when(F.col("topic") != REJECTED, F.col("payload")))
        .withColumn("log", F.map_entries(payload_map))
        .withColumn("log", to_non_null_map(F.col("log"), "key", "value"))
        .select(
            "seq",
            "topic",
            ts.alias("ts"),
            day_of(ts).alias("dt"),
            restore_numbers(F.try_element_at("log", F.lit("mid"))).alias("mid"),
            F.sort_array(F.map_keys("log")).alias("members"),
            "payload",
        )
    )


def start_change_router(
    spark: SparkSession,
    config: JobConfig,
    database: str = DATABASE,
    topics: str | None = None,
) -> Job:
    """Publish new orders, new order lines and user versions from `database` to `topics` as JSON."""
    messages_df = route_changes(config.feed(spark, "change_entries"), database)
    target = topics or f"{config.output}/{CHANGE_TOPICS}"
    return start_job(
        spark, config, change_topics=write_topics(messages_df, target, config.kafka)
    )


def change_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log and return each published record with its fields."""
    warehouse = replay(spark, data_dir, "change_entries", start_change_router)
    fields = to_sorted_entries(F.from_json("payload", "map<string,string>"))
    return read_published_messages(spark, f"{warehouse}/{CHANGE_TOPICS}").select(
        "seq", "row_no", "topic", fields.alias("fields"), "payload"
    )


def start_topic_decoder(spark: SparkSession, config: JobConfig) -> Job:
    """Append each topic's messages to its record table and quarantine those that fail to decode.

    Values aren't validated. The output uses the `data_dir` layout, so batch reports can run on it.
    The log tables store the parsed timestamp in `ts` and the raw value in `ts_text`.
    """
    writers = {}
    for topic, table_name in RECORD_TABLES.items():
        records_df = decode(config.topics(spark, topic), TOPIC_FIELDS[topic]).filter(
            "readable"
        )
        if "ts" in TOPIC_FIELDS[topic]:
            records_df = records_df.withColumns(
                {"ts_text": F.col("ts"), "ts": parse_epoch_millis("ts")}
            )
        records_df = records_df.withColumn("arrival_date", utc_day("arrived_at"))
        writers[f"decode_{topic}"] = write_files(
            records_df.drop("topic", "payload", "readable"),
            input_path(config.output, table_name),
            "arrival_date",
        )

    is_known_topic = F.col("topic").isin(*TOPIC_FIELDS)
    reason = F.when(~is_known_topic, "unknown_topic").when(
        ~F.col("readable"), MALFORMED
    )
    rejected_df = (
        decode(config.topics(spark), [])
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    quarantine_writer = upserts(
        rejected_df, Table(spark, config.output, DECODE_QUARANTINE)
    )
    return start_job(spark, config, **writers, decode_quarantine=quarantine_writer)


def topic_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics and return each message's status and decoded values."""
    warehouse = replay(spark, data_dir, "topic_messages", start_topic_decoder)
    result_dfs = [
        Table(spark, warehouse, DECODE_QUARANTINE)
        .read()
        .selectExpr("seq", "topic", "reason status")
    ]
    for topic, table_name in RECORD_TABLES.items():
        reader = spark.read.schema(f"{INPUT_SCHEMAS[table_name]}, ts_text string")
        value_cols = (
            "ts_text" if name == "ts" else name for name in TOPIC_FIELDS[topic]
        )
        result_dfs.append(
            reader.parquet(input_path(warehouse, table_name)).select(
                "seq",
                F.lit(topic).alias("topic"),
                F.lit("ok").alias("status"),
                F.array(*value_cols).alias("field_values"),
            )
        )
    return union_by_name(result_dfs)
