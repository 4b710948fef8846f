"""Score devices for coupon abuse, training on manual reviews to catch what the fixed rule misses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import HOUR_MS, interval_index, day_start_millis
from tillflow.models.training import (
    feature_vector,
    fit_classifier,
    compute_ranking_metrics,
    report_metrics,
    save_and_load,
    with_probability,
)
from tillflow.operators.versions import deduplicate_messages
from tillflow.plans.records import read_events
from tillflow.session import ReportCallback, log_report, warehouse_dir
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import COUPON, VIEW
from tillflow.sources.scratch import Staged

# No feature relies on claims falling within one short window or on a complete absence of views,
# the two conditions an abuser can manipulate to evade the rule.
_FEATURES = (
    "ln(events)",
    "log1p(claims)",
    "log1p(accounts)",
    "log1p(claiming_accounts)",
    "log1p(claim_only_accounts)",
    "log1p(passing_accounts)",
    "claims / (events + 2)",
    "views / (events + 2)",
)


def build_device_features(events: DataFrame) -> DataFrame:
    """Aggregate event counts and account activity features per device."""
    per_account = (
        deduplicate_messages(
            events.filter(F.col("mid").isNotNull()), "mid", "uid", "evid", "ts"
        )
        .groupBy("mid", "uid")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("evid") == COUPON).alias("claims"),
            F.count_if(F.col("evid") == VIEW).alias("views"),
            interval_index(F.max("ts") - F.min("ts"), HOUR_MS).alias("hours"),
        )
    )
    has_claims = F.col("uid").isNotNull() & (F.col("claims") > 0)
    return per_account.groupBy("mid").agg(
        *(F.sum(name).alias(name) for name in ("events", "claims", "views")),
        F.count("uid").alias("accounts"),
        F.count_if(has_claims).alias("claiming_accounts"),
        F.count_if(has_claims & (F.col("views") == 0)).alias("claim_only_accounts"),
        F.count_if(has_claims & (F.col("hours") == 0)).alias("passing_accounts"),
    )


def coupon_abuse_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 3, 4),
    report: ReportCallback = log_report,
) -> DataFrame:
    """Train on reviews before `cutoff`, score all devices, and evaluate on later reviews."""
    output = warehouse_dir(spark, output)
    is_train = F.unix_millis("reviewed_at") < day_start_millis(cutoff)
    labels = (
        read_input(spark, data_dir, "device_reviews")
        .filter(F.col("abusive").isin(0, 1))
        .withColumns(
            {
                "label": F.col("abusive"),
                "split": F.when(is_train, "train").otherwise("test"),
            }
        )
    )
    device_features = Staged(
        build_device_features(read_events(spark, data_dir)).join(labels, "mid", "left")
    )
    devices = device_features.rows.fillna({"split": "unlabelled"}).select(
        "mid", "split", "label", feature_vector(map(F.expr, _FEATURES))
    )
    model = fit_classifier(
        devices.filter("split = 'train'"), len(_FEATURES), penalty=0.02
    )
    scored = with_probability(
        save_and_load(model, output, "coupon_abuse"), devices, "score"
    )
    metrics = compute_ranking_metrics(scored.filter("split = 'test'"), "score")
    report_metrics(spark, output, "coupon_abuse", metrics, report)
    return scored.drop("label")
