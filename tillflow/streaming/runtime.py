"""Shared streaming runtime: job configuration, lifecycle, watermarks and end-of-input handling."""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.functions.times import SECOND_MS, SECOND_US
from tillflow.session import log, runs_locally, settings, work_dir
from tillflow.sources import feeds, files
from tillflow.sources.inputs import input_path

REFRESH_SECONDS = 5

# Arrival time of the end-of-input marker: 9000-01-01.
END_OF_INPUT_TIMESTAMP_US = 221_845_392_000 * SECOND_US

# Use RocksDB on a cluster, where state can outgrow an executor's heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The local filesystem already provides checksums and atomic renames. The default implementations
# spawn several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a streaming job.

    Attributes:
        source: The input directory or file, or `kafka://host:port` for topics.
        output: The warehouse directory for the job's output tables.
        checkpoint: The checkpoint directory for offsets and state. Different jobs may share one.
        trigger_seconds: The trigger interval. If None, the job processes all available data and
            stops (`availableNow`), and the next run resumes from the checkpoint.
        source_format: The input file format, `parquet` or `json`.
        batch_limit: The maximum number of files or Kafka messages per batch. Ignored by jobs with
            windows or joins; see `in_whole_batches`.
        first_offsets: The Kafka starting offsets if there is no checkpoint, `latest` or `earliest`.
        disorder_seconds: The watermark delay for out-of-order arrivals. Results are delayed by this
            long, and jobs with windows or joins quarantine records that are later than this.
        kafka: Client settings and topic names for a Kafka source.
    """

    source: str
    output: str
    checkpoint: str
    trigger_seconds: float | None = None
    source_format: str = "parquet"
    batch_limit: int | None = None
    first_offsets: str = "latest"
    disorder_seconds: int = 10
    kafka: feeds.KafkaSettings = feeds.KafkaSettings()

    def __post_init__(self) -> None:
        if self.disorder_seconds < 1:
            raise ValueError(
                "disorder_seconds must be positive, as a batch may end mid-instant"
            )

    @property
    def drains(self) -> bool:
        """Whether the job stops after processing all available data."""
        return self.trigger_seconds is None

    def batch_name(self, batch_id: int) -> str:
        """Return a batch name that is stable across replays and unique across checkpoints."""
        return f"{self.checkpoint}#{batch_id}"

    def reading(self, upstream_output: str) -> JobConfig:
        """Return the config for a downstream job that reads the topics at `upstream_output`."""
        return replace(
            self,
            source=upstream_output,
            source_format="parquet",
            batch_limit=None,
            first_offsets="earliest",
        )

    def in_whole_batches(self) -> JobConfig:
        """Return a copy without `batch_limit`, for jobs with an arrival-time watermark.

        Files and partitions written in parallel overlap in time. Reading only some of them in a
        batch would advance the watermark past the rest, so these jobs can't honour `batch_limit`.
        """
        if self.batch_limit:
            log.warning(
                "batch_limit is ignored, so that no window closes before it has been read"
            )
        return replace(self, batch_limit=None)

    def feed(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream the source as the raw feed `name`."""
        return feeds.read_files(
            spark, self.source, name, self.source_format, self.batch_limit
        )

    def topics(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream messages from `topics`, or from all of the source's topics if none are given."""
        read_options = (
            self.source_format,
            self.batch_limit,
            self.first_offsets,
            self.kafka,
        )
        return feeds.read_topics(spark, self.source, topics, *read_options)


@dataclass
class Job:
    """A group of streaming queries that run and fail together, ordered upstream first.

    The optional `refresh` callback is called every few seconds during `wait`.
    """

    queries: list[StreamingQuery] = field(default_factory=list)
    refresh: Callable[[], object] | None = None

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        with self.stopped_on_error():
            running, last_refresh = self.queries, time.monotonic()
            while running:
                running = [
                    query for query in running if not query.awaitTermination(0.1)
                ]
                if self.refresh and time.monotonic() >= last_refresh + REFRESH_SECONDS:
                    last_refresh = time.monotonic()
                    self.refresh()

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        with self.stopped_on_error():
            for query in self.queries:
                query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. A restarted job resumes from its checkpoint."""
        for query in self.queries:
            query.stop()

    @contextmanager
    def stopped_on_error(self) -> Iterator[Job]:
        """Stop the job if the block raises, so that no orphaned queries keep running."""
        try:
            yield self
        except BaseException:
            self.stop()
            raise


JobStarter = Callable[[SparkSession, JobConfig], Job]


def start_job(
    spark: SparkSession, config: JobConfig, **writers: DataStreamWriter
) -> Job:
    """Start one query per writer, each with a checkpoint subdirectory named after it."""
    trigger = (
        {"availableNow": True}
        if config.drains
        else {"processingTime": f"{config.trigger_seconds} seconds"}
    )
    checkpoint_hash = f"{zlib.crc32(config.checkpoint.encode()):08x}"
    with settings(
        spark, _get_stream_defaults(spark, config)
    ), Job().stopped_on_error() as job:
        for name, writer in writers.items():
            named_writer = writer.queryName(f"{name}_{checkpoint_hash}").trigger(
                **trigger
            )
            job.queries.append(
                named_writer.start(checkpointLocation=f"{config.checkpoint}/{name}")
            )
    return job


def start_in_stages(
    spark: SparkSession, *stages: Sequence[tuple[JobStarter, JobConfig]]
) -> Job:
    """Start dependent jobs in order. An `availableNow` stage waits for earlier stages to finish."""
    with Job().stopped_on_error() as job:
        for stage in stages:
            if all(config.drains for _, config in stage):
                job.wait()
            for starter, config in stage:
                job.queries += starter(spark, config).queries
    return job


def _get_stream_defaults(spark: SparkSession, config: JobConfig) -> dict[str, str]:
    """Return defaults for settings that are unset in the session. Queries copy them at startup."""
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if runs_locally(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= _CLUSTER_SETTINGS
    if files.get_filesystem_scheme(spark, config.checkpoint) == "file":
        defaults |= _LOCAL_DISK_SETTINGS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def with_arrival_watermark(messages: DataFrame, config: JobConfig) -> DataFrame:
    """Add a watermark on `arrived_at` that `signal_end_of_input` advances past all data.

    Feeds deliver in arrival order, so unlike an event-time watermark, this one never drops a record
    because it was sent late.
    """
    return (
        with_end_marker(messages, config)
        .withWatermark("arrived_at", f"{config.disorder_seconds} seconds")
        .filter(F.unix_micros("arrived_at") < END_OF_INPUT_TIMESTAMP_US)
    )


def read_late_watermark_us(
    spark: SparkSession, config: JobConfig, query: str, batch: int
) -> int:
    """Return the arrival time up to which stateful operators may drop a batch's rows as late.

    This is the previous batch's watermark, which the checkpoint persists across restarts.
    """
    if not batch:
        return 0
    offset_log = files.read_text(
        spark, f"{config.checkpoint}/{query}/offsets/{batch - 1}"
    )
    return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] * (
        SECOND_US // SECOND_MS
    )


def with_end_marker(messages: DataFrame, config: JobConfig) -> DataFrame:
    """Add a sentinel row with a far-future arrival time once `signal_end_of_input` is called."""
    spark = messages.sparkSession
    marker_dir = _end_marker_dir(config)
    if not config.drains and files.list_names(spark, marker_dir):
        raise ValueError(
            f"The input of {config.checkpoint} has been ended; use a new checkpoint."
        )
    files.make_folder(spark, marker_dir)
    marker_ts = F.timestamp_micros(F.lit(END_OF_INPUT_TIMESTAMP_US))
    # Fill non-nullable columns: turning nullable in the marker's batch would break the state schema.
    placeholders = (
        F.lit(0).cast(f.dataType).alias(f.name)
        for f in messages.schema
        if not f.nullable
    )
    marker = (
        spark.readStream.text(marker_dir)
        .select(*placeholders)
        .withColumn("arrived_at", marker_ts)
    )
    return messages.unionByName(marker, allowMissingColumns=True)


def signal_end_of_input(spark: SparkSession, config: JobConfig) -> None:
    """Write the end-of-input marker, which closes all open windows and expires pending state.

    This is irreversible and affects all jobs that share the checkpoint directory.
    """
    marker_path = f"{_end_marker_dir(config)}/marker"
    if not files.exists(spark, marker_path):
        files.create_text(spark, marker_path, "end of input\n")


def _end_marker_dir(config: JobConfig) -> str:
    return f"{config.checkpoint}/end_of_input"


def run_to_end(spark: SparkSession, config: JobConfig, start: JobStarter) -> None:
    """Run a job to completion over a bounded feed, flushing all pending results."""
    signal_end_of_input(spark, config)
    start(spark, replace(config, trigger_seconds=None)).wait()


def replay(spark: SparkSession, data_dir: str, feed: str, start: JobStarter) -> str:
    """Run a job over the recorded `feed` in `data_dir` and return its new warehouse directory."""
    replay_dir = work_dir(spark, "replay")
    config = JobConfig(
        input_path(data_dir, feed),
        f"{replay_dir}/warehouse",
        f"{replay_dir}/checkpoint",
    )
    run_to_end(spark, config, start)
    return config.output
