"""Batch readers for input tables, each a Parquet file or directory `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
