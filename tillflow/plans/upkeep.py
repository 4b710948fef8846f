"""Maintenance tasks for warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillflow.sources.table import Table
from tillflow.sources.warehouse import COUPON_ALERTS, DAILY_ACTIVE, ORDERS, SALES, USERS

_TABLES = {
    spec.name: spec for spec in (COUPON_ALERTS, DAILY_ACTIVE, ORDERS, SALES, USERS)
}


def compact_table(
    spark: SparkSession, warehouse: str, table: str, day: date | None = None
) -> list[str]:
    """Compact a table and return its orphaned directories. Stop the job that writes to it first."""
    if table not in _TABLES:
        raise ValueError(f"table must be one of {', '.join(_TABLES)}")
    target_table = Table(spark, warehouse, _TABLES[table])
    target_table.compact([day] if day else None)
    return target_table.unlisted()
