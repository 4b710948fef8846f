"""Reshaping of aggregated metrics. Inputs have only a few rows per day, so windows stay small."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import HOURS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that expands each input row into the given rows of columns and literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def fill_missing_hours(
    hourly_df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return all 24 hours for each `key`, filling missing values of `value_col` with 0."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", value_col)))
    filled = F.coalesce(F.try_element_at("_by_hour", "hour"), F.lit(0))
    return (
        hourly_df.groupBy(*key)
        .agg(by_hour.alias("_by_hour"))
        .withColumn("hour", F.explode(F.lit(list(HOURS))))
        .select(*key, "hour", filled.alias(value_col))
    )


def previous_day_value(value: Column | str, *key: str) -> Column:
    """Return `value` for the same `key` on the calendar day before `dt`, or 0 if it is missing."""
    previous_day_window = (
        Window.partitionBy(*key).orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    return F.coalesce(F.max(value).over(previous_day_window), F.lit(0))


def cumulative_daily_sum(value: Column | str) -> Column:
    """Return the running total of `value` up to and including `dt`. Expects one row per day."""
    return F.sum(value).over(Window.orderBy("dt"))
