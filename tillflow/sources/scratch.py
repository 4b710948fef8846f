"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.session import work_dir
from tillflow.sources.files import CreatedPathTracker


class Staged:
    """A DataFrame materialized to Parquet, which truncates its lineage and provides size statistics.

    A `with` block deletes the files on exit. Don't release them while a lazy result depends on them.

    Attributes:
        rows: A DataFrame backed by the staged files.
        path: The staging directory.
        stats: The row `count` and any other requested aggregates, observed during the write.
    """

    def __init__(
        self,
        rows: DataFrame,
        reader: SparkSession | None = None,
        path: str | None = None,
        **aggregates: Column,
    ) -> None:
        """Write `rows`, to a new `path` if given. Read back with `reader` or their own session."""
        spark = reader or rows.sparkSession
        self._own = CreatedPathTracker(spark)
        self.path = self._own.claim(path or work_dir(spark, "staged"))
        aggregates = {"count": F.count(F.lit(1)), **aggregates}
        observation = Observation()
        observed_df = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        observed_df.write.parquet(self.path)
        self.stats = observation.get
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def __enter__(self) -> Staged:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the staged files. `rows` must not be read afterwards."""
        self._own.release(self.path)
