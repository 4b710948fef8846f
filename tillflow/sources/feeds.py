"""Streaming sources and sinks for landing directories and Kafka topics.

A source is either a path or a Kafka address, `kafka://host:port,host:port`. Kafka requires Spark's
Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillflow.sources import files
from tillflow.sources.schemas import INPUT_SCHEMAS, TOPIC_FIELDS

KAFKA_PREFIX = "kafka://"

_PARTITION_BITS = 16
_ARRIVAL_HEADER = "arrived_at_micros"


@dataclass(frozen=True)
class KafkaSettings:
    """Connection settings for a Kafka cluster. Each entry has the form `name=value`.

    Attributes:
        client_options: Kafka client options, such as `security.protocol=SSL`.
        topic_names: Cluster-specific topic name overrides, such as `startup=app.launches`.
    """

    client_options: Sequence[str] = ()
    topic_names: Sequence[str] = ()

    def options(self, address: str) -> dict[str, str]:
        """Return the connector options for the brokers at a `kafka://` address."""
        config = {
            "bootstrap.servers": address.removeprefix(KAFKA_PREFIX),
            **_parse_key_values(self.client_options),
        }
        return {f"kafka.{name}": value for name, value in config.items()}

    def names(self) -> dict[str, str]:
        """Return the topic overrides as a mapping from library name to cluster name."""
        return _parse_key_values(self.topic_names)


def _parse_key_values(entries: Sequence[str]) -> dict[str, str]:
    if not all("=" in entry for entry in entries):
        raise ValueError("every Kafka setting must have the form name=value")
    return dict(entry.split("=", 1) for entry in entries)


def read_files(
    spark: SparkSession,
    source: str,
    feed: str,
    file_format: str = "parquet",
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream the files at `source` with the schema of `feed`, at most `batch_limit` per batch."""
    reader = spark.readStream.format(file_format).schema(INPUT_SCHEMAS[feed])
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    if files.is_file(spark, source):
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.load(source)


def read_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    file_format: str = "parquet",
    batch_limit: int | None = None,
    starting_offsets: str = "latest",
    kafka: KafkaSettings = KafkaSettings(),
) -> DataFrame:
    """Stream messages from `topics`, or from all topics if none are given.

    The columns are `seq`, `row_no`, `arrived_at`, `payload` and `topic`. `batch_limit` counts files
    for a directory and messages for Kafka, where a new checkpoint begins at `starting_offsets`.
    """
    if source.startswith(KAFKA_PREFIX):
        subscription = ",".join(
            kafka.names().get(topic, topic) for topic in topics or TOPIC_FIELDS
        )
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka.options(source))
            .options(
                subscribe=subscription,
                startingOffsets=starting_offsets,
                includeHeaders=True,
            )
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return from_kafka(reader.load(), kafka)
    messages = read_files(spark, source, "topic_messages", file_format, batch_limit)
    messages = messages.fillna({"row_no": 0})
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def write_topics(
    messages: DataFrame, target: str, kafka: KafkaSettings = KafkaSettings()
) -> DataStreamWriter:
    """Return a writer that routes messages by topic: exactly once to files, at least once to Kafka."""
    if target.startswith(KAFKA_PREFIX):
        writer = to_kafka(messages, kafka).writeStream.format("kafka")
        return writer.options(**kafka.options(target))
    return write_files(messages, target, "topic")


def write_files(
    df: DataFrame, path: str, partition_col: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Return a writer that appends to `path` exactly once, partitioned by `partition_col`."""
    return (
        df.writeStream.format(file_format)
        .partitionBy(partition_col)
        .option("path", path)
    )


def to_kafka(messages: DataFrame, kafka: KafkaSettings = KafkaSettings()) -> DataFrame:
    """Convert messages to Kafka records.

    The key encodes message order and distributes records evenly across partitions. A header stores
    the arrival time, which can be hours before the publish time when a job processes a backlog.
    """
    arrival_time = F.unix_micros("arrived_at").cast("string").cast("binary")
    header = F.struct(F.lit(_ARRIVAL_HEADER).alias("key"), arrival_time.alias("value"))
    return messages.select(
        _map_topic_name(kafka.names()),
        F.concat_ws(":", "seq", "row_no").alias("key"),
        F.col("payload").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka(records: DataFrame, kafka: KafkaSettings = KafkaSettings()) -> DataFrame:
    """Convert Kafka records to messages.

    For records from other producers, `seq` is derived from the offset and partition, and
    `arrived_at` falls back to the record timestamp.
    """
    header = F.get(F.filter("headers", lambda h: h.key == _ARRIVAL_HEADER), 0)
    arrival_time = F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    seq, row_no = (
        F.regexp_extract(F.col("key").cast("string"), r"\A(\d+):(\d+)\z", group)
        for group in (1, 2)
    )
    fallback_seq = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(
        F.coalesce(seq.try_cast("bigint"), fallback_seq).alias("seq"),
        F.coalesce(row_no.try_cast("int"), F.lit(0)).alias("row_no"),
        F.coalesce(arrival_time, "timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
        _map_topic_name(
            {external: internal for internal, external in kafka.names().items()}
        ),
    )


def _map_topic_name(mapping: Mapping[str, str]) -> Column:
    renamed = (F.when(F.col("topic") == old, new) for old, new in mapping.items())
    return F.coalesce(*renamed, "topic").alias("topic")
