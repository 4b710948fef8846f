"""Compare a Spark result with its SQL definition, run by DuckDB over the same files."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.definitions import definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(column_name: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if column_name == "payload" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: (
            [repr(v) for v, keep in zip(row, non_float_mask) if keep],
            repr(row),
        ),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str
) -> int:
    """Assert that the schema and rows match the SQL definition, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(definition(name), data_dir)
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    return actual.num_rows
