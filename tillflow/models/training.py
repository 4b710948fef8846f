"""Shared helpers for fitting classifiers, saving models and computing ranking metrics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.ordered import with_window_measures, preceding_sum
from tillflow.operators.series import explode_rows
from tillflow.session import ReportCallback
from tillflow.sources import files
from tillflow.sources.scratch import Staged

# Default first day of the holdout period. Predictive models train only on earlier data.
DEFAULT_CUTOFF = date(2024, 2, 22)

_PRIOR_WEIGHT = 0.01
_NUM_SCORE_BUCKETS = 100_000

FittedModel = TypeVar("FittedModel", bound=Model)


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble non-null numeric columns into the `features` vector for Spark ML estimators."""
    return array_to_vector(
        F.array(*(value.cast("double") for value in features))
    ).alias("features")


def _new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_and_load(model: FittedModel, warehouse: str, name: str) -> FittedModel:
    """Save a model as a new version under `<warehouse>/models/<name>`, and load that copy."""
    path = f"{warehouse}/models/{name}/{_new_version()}"
    model.save(path)
    return type(model).load(path)


def report_metrics(
    spark: SparkSession,
    warehouse: str,
    name: str,
    metrics: Mapping[str, object],
    report: ReportCallback,
) -> None:
    """Write a model's holdout metrics under `<warehouse>/model_quality/<name>`, and report them."""
    path = f"{warehouse}/model_quality/{name}/{_new_version()}.json"
    files.create_text(spark, path, json.dumps(metrics))
    report({"model": name, **metrics})


def fit_classifier(
    examples: DataFrame, num_features: int, penalty: float
) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression to a `features` vector and a binary `label`.

    One low-weight example of each class is added as a prior, so that single-class or empty
    training data still gives a usable model.
    """
    zero_vector = feature_vector([F.lit(0)] * num_features)
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        zero_vector,
        explode_rows({"label": label, "weight": _PRIOR_WEIGHT} for label in (0, 1)),
    )
    weighted = examples.select(
        "features", F.col("label").cast("int"), F.lit(1.0).alias("weight")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=penalty)
    return estimator.fit(weighted.unionByName(prior))


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace `features` with `output_col`, the predicted probability of the positive class."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    return model.transform(df).select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def compute_ranking_metrics(
    scored: DataFrame, score_col: str
) -> dict[str, float | None]:
    """Evaluate the predicted probabilities in `score_col` against a binary `label`.

    `auc` is the probability that a random positive outscores a random negative, with ties counting
    half. It is exact: scores are bucketed only to distribute the sort across tasks.
    """
    is_positive = F.col("label").cast("int") == 1
    score_counts = scored.groupBy(F.col(score_col).alias("level")).agg(
        F.count_if(is_positive).alias("yes"), F.count_if(~is_positive).alias("no")
    )
    with Staged(
        score_counts.withColumn("range", F.floor(F.col("level") * _NUM_SCORE_BUCKETS))
    ) as bucketed:
        ordered = with_window_measures(
            bucketed.rows, [], ["range", "level"], 1, beaten=preceding_sum(F.col("no"))
        )
        metrics = ordered.selectExpr(
            "sum(yes) AS positives",
            "sum(no) AS negatives",
            "try_divide(sum(yes * (beaten + no / 2)), double(sum(yes)) * sum(no)) AS auc",
            "try_divide(sum(level * (yes + no)), sum(yes + no)) AS mean_chance",
        )
        return metrics.first().asDict()
