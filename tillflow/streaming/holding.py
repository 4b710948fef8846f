"""Buffer messages until a time interval closes, then process the interval as a batch.

Some rules compare messages that are close in time. A stream-stream join or per-key aggregation
would send a hot key to a single task, and sliding windows would store many copies of each message.
Instead, each micro-batch is decoded and written once, next to the checkpoint, and retained for the
rule's lookback period. Skew-resistant batch operators then evaluate the rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillflow.functions.times import SECOND_MS
from tillflow.operators.decoding import LATE, rejected
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table
from tillflow.sources.warehouse import build_quarantine_spec
from tillflow.streaming.notes import BatchMetadataStore
from tillflow.streaming.runtime import (
    END_OF_INPUT_TIMESTAMP_US,
    JobConfig,
    with_end_marker,
)

_MIN_TIMESTAMP_MS = -(1 << 62)


@dataclass(frozen=True)
class ClosedInterval:
    """An arrival-time interval [`start_ms`, `end_ms`) that will receive no more messages.

    `messages` contains every valid message from the interval and the lookback period before it.
    """

    messages: DataFrame
    start_ms: int
    end_ms: int


def foreach_closed_interval(
    validated_df: DataFrame,
    config: JobConfig,
    job: str,
    step_seconds: int,
    lookback_seconds: int,
    handler: Callable[[ClosedInterval], object],
) -> DataStreamWriter:
    """Call `handler` as arrival-time intervals close, and evict messages older than the lookback.

    Intervals span whole steps and have no gaps or overlaps. Rejected messages are quarantined, as
    are late messages whose interval has already closed, with their decoded fields as the payload.
    """
    spark = validated_df.sparkSession
    step_ms = step_seconds * SECOND_MS
    lookback_ms = lookback_seconds * SECOND_MS
    quarantine = Table(spark, config.output, build_quarantine_spec(job))
    metadata_store = BatchMetadataStore(spark, config, job)
    arrival_ms = F.unix_millis("arrived_at")
    is_valid = F.col("reason").isNull()
    is_message = F.unix_micros("arrived_at") < END_OF_INPUT_TIMESTAMP_US
    staged_by_path: dict[str, Staged] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = metadata_store.before(batch_id)
        start_ms = metadata.get("end_ms", _MIN_TIMESTAMP_MS)
        buffered = metadata.get("held", {})
        for staging_path in staged_by_path.keys() - buffered.keys():
            staged_by_path.pop(staging_path).release()

        staging_path = f"{config.checkpoint}/{job}_held/{uuid.uuid4().hex}"
        staged = staged_by_path[staging_path] = Staged(
            _mark_late_messages(batch_df, start_ms),
            spark,
            staging_path,
            rejected=F.count("reason"),
            clock_ms=F.coalesce(F.max(arrival_ms), F.lit(start_ms)),
            newest_ms=F.max(F.when(is_valid & is_message, arrival_ms)),
        )
        if staged.stats["rejected"]:
            quarantine.upsert(rejected(staged.rows))
        if staged.stats["newest_ms"] is not None:
            buffered[staging_path] = staged.stats["newest_ms"]

        watermark_ms = staged.stats["clock_ms"] - config.disorder_seconds * SECOND_MS
        end_ms = max(start_ms, watermark_ms // step_ms * step_ms)
        if buffered and end_ms > start_ms:
            in_range = is_valid & arrival_ms.between(start_ms - lookback_ms, end_ms - 1)
            messages_df = (
                spark.read.schema(staged.rows.schema)
                .parquet(*buffered)
                .filter(in_range)
            )
            handler(
                ClosedInterval(
                    messages_df.drop("reason", "payload", "topic"), start_ms, end_ms
                )
            )
        retained = {
            path: latest_ms
            for path, latest_ms in buffered.items()
            if latest_ms >= end_ms - lookback_ms
        }
        metadata_store.write(batch_id, end_ms=end_ms, held=retained)

    return with_end_marker(validated_df, config).writeStream.foreachBatch(process_batch)


def _mark_late_messages(validated_df: DataFrame, start_ms: int) -> DataFrame:
    is_late = F.col("reason").isNull() & (F.unix_millis("arrived_at") < start_ms)
    return validated_df.withColumns(
        {
            "reason": F.when(is_late, LATE).otherwise(F.col("reason")),
            "payload": F.when(is_late, F.to_json(F.struct("*"))).otherwise(
                F.col("payload")
            ),
        }
    )
