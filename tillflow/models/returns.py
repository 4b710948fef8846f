"""Predict which known devices will launch the app again in the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.models.training import (
    DEFAULT_CUTOFF,
    feature_vector,
    fit_classifier,
    compute_ranking_metrics,
    report_metrics,
    save_and_load,
    with_probability,
)
from tillflow.plans.records import read_launches
from tillflow.session import ReportCallback, log_report, warehouse_dir
from tillflow.sources.scratch import Staged

WEEK_DAYS = 7

# Use rates and recent counts rather than totals, so features stay comparable as the history grows.
_FEATURES = (
    "ln(days_away)",
    "ln(days_known)",
    "ln(active_days / days_known)",
    "log1p(days_last_week)",
    "active_days = 1",
)


def device_features_as_of(active_days: DataFrame, as_of_date: date) -> DataFrame:
    """Build features for the devices seen before `as_of_date`.

    `label` is true if the device launches in the week starting on that date.
    """
    days_ago = F.datediff(F.lit(as_of_date), "log_date")
    past_days_ago = F.when(days_ago > 0, days_ago)
    return (
        active_days.groupBy("mid")
        .agg(
            F.min(past_days_ago).alias("days_away"),
            F.max(past_days_ago).alias("days_known"),
            F.count(past_days_ago).alias("active_days"),
            F.count_if(past_days_ago <= WEEK_DAYS).alias("days_last_week"),
            F.bool_or(days_ago.between(1 - WEEK_DAYS, 0)).alias("label"),
        )
        .filter(F.col("active_days") > 0)
        .withColumn("last_dt", F.date_sub(F.lit(as_of_date), "days_away"))
        .select("mid", "last_dt", "label", feature_vector(map(F.expr, _FEATURES)))
    )


def device_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    report: ReportCallback = log_report,
) -> DataFrame:
    """Predict each previously seen device's probability of launching in the week from `cutoff`.

    The model trains on features as of one week earlier, so all training labels precede the cutoff.
    Launches on or after `cutoff` are used only for evaluation.
    """
    output = warehouse_dir(spark, output)
    active_days = Staged(
        read_launches(spark, data_dir).select("mid", "log_date").distinct()
    ).rows
    history = active_days.filter(F.col("log_date") < cutoff)
    train = device_features_as_of(history, cutoff - timedelta(days=WEEK_DAYS))
    fitted = fit_classifier(train, len(_FEATURES), penalty=0.001)
    model = save_and_load(fitted, output, "device_return")
    scored = with_probability(
        model, device_features_as_of(active_days, cutoff), "return_chance"
    )
    report_metrics(
        spark,
        output,
        "device_return",
        compute_ranking_metrics(scored, "return_chance"),
        report,
    )
    return scored.drop("label")
