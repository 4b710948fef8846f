"""Metadata that a sink persists between micro-batches, such as its watermark."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tillflow.sources import files
from tillflow.streaming.runtime import JobConfig


class BatchMetadataStore:
    """Small JSON metadata files keyed by batch ID, stored next to a query's checkpoint.

    Each batch starts from an earlier batch's metadata, so replays are deterministic.
    """

    def __init__(self, spark: SparkSession, config: JobConfig, query: str) -> None:
        self._spark = spark
        self._folder = f"{config.checkpoint}/{query}_notes"
        self._own = files.CreatedPathTracker(spark)

    def before(self, batch_id: int) -> dict[str, Any]:
        """Return the latest metadata from before `batch_id`, or an empty dict if there is none."""
        earlier_ids = [
            stored_id for stored_id in self._numbers() if stored_id < batch_id
        ]
        return (
            json.loads(files.read_text(self._spark, self._path(earlier_ids[-1])))
            if earlier_ids
            else {}
        )

    def write(self, batch_id: int, **metadata: object) -> None:
        """Write metadata for `batch_id` if absent, and delete this run's files no replay needs."""
        stored_ids = self._numbers()
        if batch_id not in stored_ids:
            self._own.create_text(self._path(batch_id), json.dumps(metadata))
            for stored_id in stored_ids[:-1]:
                self._own.release(self._path(stored_id))

    def _numbers(self) -> list[int]:
        file_names = files.list_names(self._spark, self._folder)
        return sorted(int(name) for name in file_names if name.isdigit())

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id}"
