"""Build small input tables and feeds from inline test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 2, 15, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def epoch_ms(seconds: float) -> int:
    """Return the timestamp `seconds` after `START`, in epoch milliseconds."""
    return round(at(seconds).timestamp() * 1000)


def _to_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        _to_arrow_table(ddl, [dict(zip(names, row)) for row in rows])
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to `data_dir` as Parquet; columns missing from a row are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(INPUT_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_feed_file(
    source_dir: str, rows: list[dict] | pa.Table, feed: str = "topic_messages"
) -> None:
    """Write the next Parquet file to a feed's source directory."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else _to_arrow_table(INPUT_SCHEMAS[feed], rows)
    )
    name = f"{len(list(Path(source_dir).iterdir())):04d}.parquet"
    # Write to a hidden file and rename it, so a running job never reads a partial file.
    pq.write_table(table, Path(source_dir, f".{name}"))
    Path(source_dir, f".{name}").rename(Path(source_dir, name))


def message(seq: int, seconds: float, topic: str, **fields: object) -> dict:
    """Build a topic message with `fields` as its JSON payload."""
    return {
        "seq": seq,
        "arrived_at": at(seconds),
        "topic": topic,
        "payload": json.dumps(fields),
    }
