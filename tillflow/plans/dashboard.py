"""Dashboard metrics: daily and hourly active devices and order amount, compared day over day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.values import change_pct, sum_or_zero
from tillflow.operators.activity import get_first_launch_hours, get_first_daily_launches
from tillflow.operators.series import (
    previous_day_value,
    fill_missing_hours,
    union_by_name,
)
from tillflow.operators.versions import deduplicate_messages
from tillflow.plans.records import read_launches, read_orders
from tillflow.plans.responses import (
    DEFAULT_DAY,
    to_json_response,
    write_response,
    get_response_text,
)
from tillflow.session import run_concurrently, warehouse_dir
from tillflow.sources.history import add_history
from tillflow.sources.table import Table, TableSpec
from tillflow.sources.warehouse import DAILY_ACTIVE, ORDERS


def first_seen_by_hour(daily_active: DataFrame) -> DataFrame:
    """Count each day's devices by hour of first launch, so hourly counts sum to the daily total."""
    by_hour = daily_active.groupBy(
        F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")
    )
    return by_hour.agg(F.count("*").alias("value"))


def amount_by_hour(orders: DataFrame) -> DataFrame:
    """Sum order amounts by hour regardless of status; null if an hour has no valid amounts."""
    by_hour = orders.groupBy(
        F.col("create_date").alias("dt"), F.col("create_hour").alias("hour")
    )
    return by_hour.agg(F.sum("total_amount").alias("value"))


def _read_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_daily_launches(read_launches(spark, data_dir))


class Metric(NamedTuple):
    """A dashboard metric with its data source and hourly aggregation."""

    label: str
    table: TableSpec
    rows: Callable[[SparkSession, str], DataFrame]
    hourly: Callable[[DataFrame], DataFrame]
    empty_day: int | None


# The IDs and display labels that the dashboard expects.
METRICS = {
    "dau": Metric("新增日活", DAILY_ACTIVE, _read_daily_active, first_seen_by_hour, 0),
    "order_amount": Metric("交易额", ORDERS, read_orders, amount_by_hour, None),
}


def total_response(spark: SparkSession, warehouse: str, day: date) -> DataFrame:
    """Return a day's totals from stored rows: `[{"id": ..., "name": ..., "value": ...}, ...]`."""
    hourly = union_by_name(
        metric.hourly(Table(spark, warehouse, metric.table).read([day])).selectExpr(
            f"value {name}"
        )
        for name, metric in METRICS.items()
    )
    tiles = (
        F.struct(
            F.lit(name).alias("id"),
            F.lit(metric.label).alias("name"),
            F.coalesce(F.sum(name), F.lit(metric.empty_day))
            .cast("variant")
            .alias("value"),
        )
        for name, metric in METRICS.items()
    )
    return hourly.agg(to_json_response(F.array(*tiles)))


def hour_response(
    spark: SparkSession, warehouse: str, metric: str, day: date
) -> DataFrame | None:
    """Return hourly metric values from stored rows: `{"today": {hour: value}, "yesterday": ...}`.

    Hours without data are omitted. Return None for an unknown metric.
    """
    if metric not in METRICS:
        return None
    days = {"today": day, "yesterday": day - timedelta(days=1)}
    stored_rows = Table(spark, warehouse, METRICS[metric].table).read(days.values())
    series = []
    for name, dt in days.items():
        points = F.collect_list(F.when(F.col("dt") == dt, F.struct("hour", "value")))
        series.append(F.map_from_entries(F.sort_array(points)).alias(name))
    return METRICS[metric].hourly(stored_rows).agg(to_json_response(F.struct(*series)))


def get_dashboard_snapshot(
    spark: SparkSession, warehouse: str, metric: str = "dau"
) -> dict[str, object]:
    """Return the totals and one metric's hourly chart for the latest day with active devices."""
    day = max(Table(spark, warehouse, DAILY_ACTIVE).days(), default=date.today())
    return {
        "day": day,
        "totals": get_response_text(total_response(spark, warehouse, day)),
        "hours": get_response_text(hour_response(spark, warehouse, metric, day)),
    }


def _backfill_metric(
    spark: SparkSession, data_dir: str, warehouse: str, name: str
) -> None:
    add_history(METRICS[name].rows(spark, data_dir), METRICS[name].table, warehouse)


def realtime_total(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Backfill the dashboard tables, write the totals for `day`, and return them as rows."""
    output = warehouse_dir(spark, output)
    run_concurrently(
        spark,
        *(partial(_backfill_metric, spark, data_dir, output, name) for name in METRICS),
    )
    schema = "array<struct<id: string, name: string, value: double>>"
    response = write_response(
        total_response(spark, output, day), output, "total", schema
    )
    return response.select(F.inline("body"))


def realtime_hour(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Backfill the dashboard tables, write both charts for `day`, and return them as rows."""
    output = warehouse_dir(spark, output)

    def build_chart(metric: str) -> DataFrame:
        _backfill_metric(spark, data_dir, output, metric)
        response = hour_response(spark, output, metric, day)
        return (
            write_response(
                response, output, f"hour-{metric}", "map<string, map<string, double>>"
            )
            .select(
                F.lit(metric).alias("id"), F.explode("body").alias("series", "hours")
            )
            .select("id", "series", F.explode("hours").alias("hour", "value"))
        )

    return union_by_name(
        run_concurrently(spark, *(partial(build_chart, metric) for metric in METRICS))
    )


def hourly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both metrics by day and hour with previous-day values, zero-filling missing hours."""
    sources = {
        "dau": get_first_launch_hours(read_launches(spark, data_dir)),
        "order_amount": read_orders(spark, data_dir),
    }
    hourly = union_by_name(
        METRICS[name].hourly(sources[name]).withColumn("id", F.lit(name))
        for name in sources
    )
    value = F.col("value").cast("double")
    return fill_missing_hours(hourly, ["id", "dt"], "value").select(
        "id",
        "dt",
        "hour",
        value.alias("today"),
        previous_day_value(value, "id", "hour").alias("yesterday"),
    )


def cumulative_active_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative active devices by hour, compared with the same hour of the previous day."""
    first_seen = first_seen_by_hour(
        get_first_launch_hours(read_launches(spark, data_dir))
    )
    hourly = fill_missing_hours(first_seen, ["dt"], "value")
    running_total = F.sum("value").over(Window.partitionBy("dt").orderBy("hour"))
    return (
        hourly.select("dt", "hour", running_total.alias("devices_so_far"))
        .withColumn("yesterday_so_far", previous_day_value("devices_so_far", "hour"))
        .withColumn(
            "change_pct", change_pct(F.col("devices_so_far"), F.col("yesterday_so_far"))
        )
    )


def day_over_day_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily launches, active devices, orders and order amount with day-over-day change."""
    launches = (
        deduplicate_messages(
            read_launches(spark, data_dir), "mid", F.col("log_date").alias("dt")
        )
        .groupBy("dt")
        .agg(F.count("*").alias("launches"), F.count_distinct("mid").alias("dau"))
    )
    orders = (
        read_orders(spark, data_dir)
        .groupBy(F.col("create_date").alias("dt"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount"))
    )
    metrics = ("launches", "dau", "orders", "order_amount")
    tiles = (
        union_by_name([launches, orders])
        .groupBy("dt")
        .agg(*(sum_or_zero(name).cast("decimal(30,2)").alias(name) for name in metrics))
        .unpivot("dt", metrics, "metric", "value")
        .withColumn("yesterday", previous_day_value("value", "metric"))
    )
    value = F.col("value")
    yesterday = F.col("yesterday")
    change = change_pct(value, yesterday).alias("change_pct")
    return tiles.select(
        "dt", "metric", value.cast("double"), yesterday.cast("double"), change
    )
