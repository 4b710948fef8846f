"""Cluster buyers into segments by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.models.training import feature_vector, save_and_load
from tillflow.operators.orders import aggregate_buyer_totals
from tillflow.plans.records import read_orders
from tillflow.session import run_concurrently, warehouse_dir
from tillflow.sources.scratch import Staged

_RFM_COLUMNS = ("recency_days", "order_count", "order_amount")
_NUM_INITIALISATIONS = 4


def fit_segments(features: DataFrame, num_segments: int, seed: int) -> PipelineModel:
    """Standardise `features` and fit k-means with several seeds, keeping the lowest-cost model."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(
        features
    )
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=num_segments,
        maxIter=100,
        tol=0.005,
    )
    fit_tasks = (
        partial(kmeans.fit, scaler.transform(features), {kmeans.seed: seed + offset})
        for offset in range(_NUM_INITIALISATIONS)
    )
    candidates = run_concurrently(features.sparkSession, *fit_tasks)
    return PipelineModel(
        [scaler, min(candidates, key=lambda model: model.summary.trainingCost)]
    )


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign every buyer to a segment by k-means, saving the scaler and the cluster centres.

    Features are log-transformed and standardised, so that neither outliers nor the currency unit
    dominate the clustering.
    """
    last_day = F.unix_date("last_dt")
    totals = Staged(
        aggregate_buyer_totals(read_orders(spark, data_dir)), last_day=F.max(last_day)
    )
    buyers = totals.rows.select(
        "user_id",
        (F.lit(totals.stats["last_day"]) - last_day).cast("int").alias("recency_days"),
        "order_count",
        F.col("order_amount").cast("double"),
    )
    if not totals.stats["count"]:
        return buyers.withColumn("segment", F.lit(0))

    rfm_vector = feature_vector(
        F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS
    )
    features = buyers.select("*", rfm_vector)
    fitted = fit_segments(features, num_segments, seed)
    model = save_and_load(fitted, warehouse_dir(spark, output), "buyer_segments")
    return model.transform(features).select(*buyers.columns, "segment")
