"""Device reports from app launch history: active, new, retained and lapsed devices."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.activity import (
    LAUNCH_ORDER,
    get_device_active_days,
    get_first_daily_launches,
)
from tillflow.operators.series import (
    explode_rows,
    previous_day_value,
    cumulative_daily_sum,
)
from tillflow.operators.versions import deduplicate_messages
from tillflow.plans.records import read_launches

CUBE_DIMENSIONS = ("area", "os", "ch", "vs")

# The length of each rolling window, in calendar days.
ROLLING_SPANS = {"dau": 1, "wau": 7, "mau": 30}


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches, devices and accounts per hour; a device counts in every hour it launches."""
    launches = deduplicate_messages(
        read_launches(spark, data_dir), "log_date", "log_hour", "mid", "uid"
    )
    return launches.groupBy(
        F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")
    ).agg(
        F.count("*").alias("launches"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"),
    )


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen devices per day, with a running total."""
    return (
        get_device_active_days(read_launches(spark, data_dir))
        .groupBy("dt")
        .agg(F.count_if(F.col("previous_dt").isNull()).alias("new_devices"))
        .withColumn("total_devices", cumulative_daily_sum("new_devices"))
    )


def device_lifecycle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed devices per day."""
    days_since_active = F.datediff("dt", "previous_dt")
    return (
        get_device_active_days(read_launches(spark, data_dir))
        .groupBy("dt")
        .agg(
            F.count_if(days_since_active.isNull()).alias("new_devices"),
            F.count_if(days_since_active == 1).alias("retained"),
            F.count_if(days_since_active > 1).alias("returned"),
            F.count("*").alias("active"),
        )
        .withColumn("lapsed", previous_day_value("active") - F.col("retained"))
        .drop("active")
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active devices and stickiness (DAU/MAU) per day.

    A device emits +1 on each active day and -1 on window expiry or its next active day, whichever
    comes first. A running sum of these deltas avoids exploding each active day into 30 rows.
    """
    deltas = []
    for name, days in ROLLING_SPANS.items():
        deltas.append({"dt": F.col("dt"), "span": name, "step": 1})
        deltas.append(
            {"dt": F.least(F.date_add("dt", days), "next_dt"), "span": name, "step": -1}
        )
    net_changes = {
        name: F.sum(F.when(F.col("span") == name, F.col("step")))
        for name in ROLLING_SPANS
    }
    return (
        get_device_active_days(read_launches(spark, data_dir))
        .select(explode_rows(deltas))
        .groupBy("dt")
        .agg(*(value.alias(name) for name, value in net_changes.items()))
        .withColumns({name: cumulative_daily_sum(name) for name in ROLLING_SPANS})
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def active_devices_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices for every combination of area, OS, channel and app version.

    Dimension values come from a device's first launch of the day. `grouped_by` lists each row's
    grouping set, which distinguishes a rolled-up dimension from a null value.
    """
    base_counts = (
        get_first_daily_launches(read_launches(spark, data_dir))
        .groupBy(F.col("log_date").alias("dt"), *CUBE_DIMENSIONS)
        .count()
    )
    sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        ["dt", *subset]
        for size in sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    return (
        base_counts.groupingSets(grouping_sets, "dt", *CUBE_DIMENSIONS)
        .agg(grouped_by.alias("grouped_by"), F.sum("count").alias("devices"))
        .select("dt", "grouped_by", *CUBE_DIMENSIONS, "devices")
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N device retention by cohort date and acquisition channel (N is `day_no`)."""
    devices = (
        read_launches(spark, data_dir)
        .groupBy("mid")
        .agg(
            F.min("log_date").alias("cohort_dt"),
            F.min_by("ch", F.struct(*LAUNCH_ORDER)).alias("ch"),
            F.collect_set("log_date").alias("days"),
        )
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_dt", "ch"))
    return (
        devices.withColumn("dt", F.explode("days"))
        .groupBy("cohort_dt", "ch", F.datediff("dt", "cohort_dt").alias("day_no"))
        .agg(F.count("*").alias("retained"))
        .select(
            "cohort_dt", "ch", "day_no", cohort_size.alias("cohort_size"), "retained"
        )
        .withColumn("rate", F.col("retained") / F.col("cohort_size"))
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive days in an array of distinct dates."""

    def build_state(last_day: Column, streak: Column, max_streak: Column) -> Column:
        return F.struct(
            last_day.alias("last"), streak.alias("run"), max_streak.alias("best")
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = F.when(F.datediff(day, acc["last"]) == 1, acc["run"] + 1).otherwise(1)
        return build_state(day, streak, F.greatest(acc["best"], streak))

    initial_state = build_state(F.lit(None).cast("date"), F.lit(0), F.lit(0))
    return F.aggregate(F.sort_array(days), initial_state, update_state)["best"].cast(
        "bigint"
    )


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first and last launch, active days, streak, accounts and app version."""
    launches = deduplicate_messages(
        read_launches(spark, data_dir), "mid", "uid", "vs", "ts", "log_date"
    )
    days = F.collect_set("log_date")
    version_sort_key = F.when(F.col("vs").isNotNull(), F.struct(*LAUNCH_ORDER))
    return launches.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("launches"),
        F.size(days).cast("bigint").alias("active_days"),
        _longest_streak(days).alias("longest_streak"),
        F.count_distinct("uid").alias("accounts"),
        F.max_by("vs", version_sort_key).alias("last_vs"),
    )
