"""Forecast next week's hourly orders, a more stable dashboard baseline than the previous day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.models.training import DEFAULT_CUTOFF, report_metrics
from tillflow.operators.series import fill_missing_hours, union_by_name
from tillflow.plans.records import read_orders
from tillflow.session import ReportCallback, log_report, warehouse_dir
from tillflow.sources.scratch import Staged

# A day's weight decays to 1/4 at this age, and to 1/16 at three times this age.
_DECAY_DAYS = 28
_NEIGHBOUR_WINDOW_DAYS = 28
_OUTLIER_THRESHOLD = 2.0


def with_forecast(hourly_orders: DataFrame, cutoff: date) -> DataFrame:
    """Add `forecast` to rows of `dt`, `hour` and `orders`, using all days before `cutoff`.

    The forecast is the mean daily total for weekdays or weekends, multiplied by the hour's share of
    daily orders, both weighted by recency. Outlier days with more than twice or less than half the
    rolling median, such as promotions and outages, are excluded.
    """
    orders = F.col("orders")
    day_total = F.col("day_total")
    weight = F.col("weight")
    hour_window = Window.partitionBy("hour")
    day_type_window = Window.partitionBy("hour", F.weekday("dt") >= 5)
    rolling_window = hour_window.orderBy(F.unix_date("dt")).rangeBetween(
        -_NEIGHBOUR_WINDOW_DAYS, _NEIGHBOUR_WINDOW_DAYS
    )

    historical_total = F.when(
        F.col("dt") < cutoff, F.sum(orders).over(Window.partitionBy("dt"))
    )
    ratio_to_median = F.try_divide(
        day_total, F.percentile(F.nullifzero(day_total), 0.5).over(rolling_window)
    )
    is_inlier = ratio_to_median.between(1 / _OUTLIER_THRESHOLD, _OUTLIER_THRESHOLD)
    decay_weight = F.pow(1 + F.datediff(F.lit(cutoff), "dt") / _DECAY_DAYS, -2)
    daily_mean = F.coalesce(
        *(
            F.try_divide(
                F.sum(weight * day_total).over(window), F.sum(weight).over(window)
            )
            for window in (day_type_window, hour_window)
        )
    )
    hourly_share = F.try_divide(
        *(F.sum(weight * value).over(hour_window) for value in (orders, day_total))
    )
    return (
        hourly_orders.withColumn("day_total", historical_total)
        .withColumn("weight", F.when(is_inlier, decay_weight))
        .select(
            *hourly_orders.columns,
            F.coalesce(daily_mean * hourly_share, F.lit(0.0)).alias("forecast"),
        )
    )


def hourly_order_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 7,
    report: ReportCallback = log_report,
) -> DataFrame:
    """Forecast hourly order counts for `days` days starting at `cutoff`.

    Actual orders in that period are used only to report the errors of the forecast and of a
    constant baseline.
    """
    output = warehouse_dir(spark, output)
    counts = (
        read_orders(spark, data_dir)
        .filter(F.col("create_date") < cutoff + timedelta(days=days))
        .groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour"))
        .agg(F.count("*").alias("orders"))
    )
    # A placeholder row with an empty hour adds each forecast date to the grid, even without orders.
    forecast_dates = spark.range(days, numPartitions=1).select(
        F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("dt"),
        F.lit("").alias("hour"),
    )
    in_horizon = F.col("dt") >= cutoff
    grid = Staged(
        with_forecast(
            fill_missing_hours(
                union_by_name([counts, forecast_dates]), ["dt"], "orders"
            ),
            cutoff,
        ),
        flat_guess=F.avg(F.when(~in_horizon, F.col("orders"))),
    )
    forecast = grid.rows.filter(in_horizon)
    errors = forecast.agg(
        F.sum("orders").alias("orders"),
        F.sum(F.abs(F.col("orders") - F.col("forecast"))).alias("error"),
        F.sum(F.abs(F.col("orders") - (grid.stats["flat_guess"] or 0.0))).alias(
            "flat_error"
        ),
    )
    report_metrics(spark, output, "hourly_orders", errors.first().asDict(), report)
    return forecast.drop("orders")
