"""Derive daily active devices from app launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import day_of, hour_of, to_local_millis
from tillflow.operators.joins import semi_join
from tillflow.operators.versions import earliest

DEVICE_DAY_KEY = ["log_date", "mid"]
LAUNCH_ORDER = ["ts", "seq"]


def with_log_date_and_hour(logs: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `log_date` and `log_hour`: the day and hour of `ts` in the shop's time zone."""
    local_ms = to_local_millis("ts", time_zone)
    return logs.withColumns(
        {"log_date": day_of(local_ms), "log_hour": hour_of(local_ms)}
    )


def get_first_daily_launches(launches: DataFrame) -> DataFrame:
    """Deduplicate to the earliest launch per device and day, for the daily active table."""
    # Sorting is faster with a high-cardinality leading column, so put a hash before the date.
    hashed = launches.withColumn("_hash", F.xxhash64(*DEVICE_DAY_KEY))
    return earliest(hashed, ["_hash", *DEVICE_DAY_KEY], LAUNCH_ORDER).drop("_hash")


def get_first_launch_hours(launches: DataFrame) -> DataFrame:
    """Return the UTC `log_date` and `log_hour` of each first daily launch, without sorting."""
    return with_log_date_and_hour(
        launches.groupBy(*DEVICE_DAY_KEY).agg(F.min("ts").alias("ts"))
    )


def filter_new_or_earlier_launches(
    first_launches: DataFrame, existing: DataFrame
) -> DataFrame:
    """Keep the first launches that are new to `existing` or precede its launch for that day.

    `unseen` is true for a device not yet counted that day, and false for a launch that is earlier
    than the one counted.
    """
    sort_key = F.struct(*LAUNCH_ORDER)
    matched = semi_join(existing, first_launches, DEVICE_DAY_KEY)
    earliest_existing = matched.groupBy(*DEVICE_DAY_KEY).agg(
        F.min(sort_key).alias("_at")
    )
    return (
        first_launches.join(earliest_existing, DEVICE_DAY_KEY, "left")
        .withColumn("unseen", F.col("_at").isNull())
        .filter(F.col("unseen") | (sort_key < F.col("_at")))
        .drop("_at")
    )


def get_device_active_days(launches: DataFrame) -> DataFrame:
    """Return one row per `mid` and active day `dt`, with the device's `previous_dt` and `next_dt`.

    Each window partition holds one row per active day, so a hot device doesn't cause skew.
    """
    device_window = Window.partitionBy("mid").orderBy("dt")
    active_days = launches.select("mid", F.col("log_date").alias("dt")).distinct()
    return active_days.withColumns(
        {
            "previous_dt": F.lag("dt").over(device_window),
            "next_dt": F.lead("dt").over(device_window),
        }
    )
