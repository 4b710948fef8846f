"""Dashboard response helpers. A response is a single-row DataFrame with a `json` string column."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default date for dashboard requests that don't specify one.
DEFAULT_DAY = date(2024, 2, 15)


def to_json_response(value: Column) -> Column:
    """Serialize `value` as the `json` column of a response, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"}).alias("json")


def get_response_text(response: DataFrame | None) -> str | None:
    """Return the response's JSON string, or None if there is no response."""
    return None if response is None else response.first()["json"]


def write_response(
    response: DataFrame, warehouse: str, name: str, schema: str
) -> DataFrame:
    """Write a response to a new directory in `<warehouse>/responses` and read it back as `body`."""
    output_dir = f"{warehouse}/responses/{name}-{uuid.uuid4().hex}"
    response.write.text(output_dir)
    stored_response = response.sparkSession.read.text(output_dir)
    return stored_response.select(F.from_json("value", schema).alias("body"))
