"""Log the progress of every micro-batch and warn when a watermark drops rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from tillflow.session import log, log_report

_LISTENER_DRAIN_TIMEOUT_SECONDS = 10


class _ProgressListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ended[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log_report(
            {
                "query": progress.name,
                "batch": progress.batchId,
                "rows": progress.numInputRows,
                "millis": progress.batchDuration,
                "state_rows": sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
            }
        )
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning(
                "%s dropped %d rows that came out of arrival order. The messages are in its "
                "quarantine; raise disorder_seconds.",
                progress.name,
                dropped_count,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self.ended.get(event.runId, Event()).set()


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of queries run inside the `with` block, including their final batches."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
        for termination_event in list(listener.ended.values()):
            termination_event.wait(_LISTENER_DRAIN_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)
