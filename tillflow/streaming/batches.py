"""foreachBatch sinks that process each micro-batch and quarantine invalid or late messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillflow.operators.decoding import LATE, filter_valid_records, rejected
from tillflow.operators.series import union_by_name
from tillflow.session import run_concurrently
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table
from tillflow.sources.warehouse import build_quarantine_spec
from tillflow.streaming.runtime import JobConfig, read_late_watermark_us


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, batch ID and requested aggregate values."""

    rows: DataFrame
    number: int
    stats: dict[str, Any]


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[MicroBatch], object], **aggregates: Column
) -> DataStreamWriter:
    """Call `handler` for each non-empty micro-batch. The last batch is replayed after a crash.

    The batch is staged first, so streaming state is updated only once, even if the rows are read
    repeatedly or executors are lost. Staging also gives `handler` regular batch plans of known
    size, with adaptive query execution, which Spark disables for stateful queries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Staged(batch_df, stream_df.sparkSession, **aggregates) as staged:
            if staged.stats["count"]:
                handler(MicroBatch(staged.rows, batch_id, staged.stats))

    return stream_df.writeStream.foreachBatch(process_batch)


def upserts(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert every batch into `table`."""
    return foreach_batch(stream_df, lambda batch: table.upsert(batch.rows))


def foreach_valid_batch(
    validated_df: DataFrame,
    config: JobConfig,
    job: str,
    handler: Callable[[MicroBatch], object],
    **aggregates: Column,
) -> DataStreamWriter:
    """Quarantine rejected messages and pass the rest to `handler`, decoding each batch once."""
    quarantine = Table(
        validated_df.sparkSession, config.output, build_quarantine_spec(job)
    )

    def route_batch(batch: MicroBatch) -> None:
        tasks = [lambda: handler(replace(batch, rows=filter_valid_records(batch.rows)))]
        if batch.stats["rejected"]:
            tasks.append(lambda: quarantine.upsert(rejected(batch.rows)))
        run_concurrently(validated_df.sparkSession, *tasks)

    return foreach_batch(
        validated_df, route_batch, rejected=F.count("reason"), **aggregates
    )


def foreach_result_batch(
    results_df: DataFrame,
    messages: DataFrame,
    config: JobConfig,
    job: str,
    handler: Callable[[MicroBatch], object],
    **aggregates: Column,
) -> DataStreamWriter:
    """Pass the results of the watermarked query `job` to `handler` and quarantine late input.

    Spark silently drops rows behind the watermark. To capture them, the input `messages` also
    bypass the stateful operator in the same micro-batches, and those behind the watermark are
    quarantined as late. Messages that already have a rejection `reason` are quarantined too.
    """
    spark = results_df.sparkSession
    quarantine = Table(spark, config.output, build_quarantine_spec(job))
    if "reason" not in messages.columns:
        messages = messages.withColumn("reason", F.lit(None).cast("string"))
    passthrough = F.col("_passing")
    is_result = F.col("_passing").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.unix_micros(passthrough.arrived_at) <= read_late_watermark_us(
            spark, config, job, batch_id
        )
        flagged = passthrough.withField(
            "reason", F.coalesce(passthrough.reason, F.when(is_late, LATE))
        )
        output_df = batch_df.withColumn("_passing", flagged).filter(
            is_result | passthrough.reason.isNotNull()
        )
        with Staged(
            output_df, spark, rejected=F.count(passthrough), **aggregates
        ) as staged:
            batch = MicroBatch(
                staged.rows.filter(is_result).drop("_passing"), batch_id, staged.stats
            )
            tasks = (
                [lambda: handler(batch)]
                if batch.stats["count"] > batch.stats["rejected"]
                else []
            )
            if batch.stats["rejected"]:
                tasks.append(
                    lambda: quarantine.upsert(
                        rejected(staged.rows.select("_passing.*"))
                    )
                )
            run_concurrently(spark, *tasks)

    combined_df = union_by_name(
        [results_df, messages.select(F.struct("*").alias("_passing"))]
    )
    return combined_df.writeStream.foreachBatch(process_batch)
