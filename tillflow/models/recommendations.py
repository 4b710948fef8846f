"""Recommend products that a buyer hasn't purchased, based on the purchases of similar buyers.

The model is a matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008), fitted by
alternating least squares. It uses the full purchase history without generating purchase pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.models.training import DEFAULT_CUTOFF, report_metrics, save_and_load
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import with_window_measures, preceding_sum
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import get_top_n_per_key
from tillflow.plans.records import read_sales
from tillflow.session import ReportCallback, log_report, run_concurrently, warehouse_dir
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table, TableSpec, store

# Map buyer and product IDs to the integer indices used by the saved model.
BUYER_INDEX = TableSpec("recommender_buyers", "user_id string, user int, count bigint")
SKU_INDEX = TableSpec("recommender_skus", "sku_id string, item int, count bigint")
RECOMMENDATIONS = TableSpec(
    "sku_recommendations", "user_id string, place int, sku_id string"
)

_ALS_PARAMS = {"rank": 16, "alpha": 10.0, "regParam": 2.0, "maxIter": 8, "seed": 0}
_TASKS_PER_COUNT = 256


def index_by_frequency(purchases: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign each value of `key` a zero-based index, in descending order of purchase `count`."""
    bucket = (
        F.pmod(F.xxhash64(key), F.lit(_TASKS_PER_COUNT))
        - F.col("count") * _TASKS_PER_COUNT
    )
    counts = purchases.groupBy(key).count().withColumn("part", bucket)
    return with_window_measures(
        counts, [], ["part", key], 1, **{index_col: preceding_sum(F.lit(1))}
    )


def fit_als_model(purchases: DataFrame, buyers: DataFrame, skus: DataFrame) -> ALSModel:
    """Fit an implicit-feedback ALS model to `purchases`, which must not be empty."""
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    interactions = join_lookup(
        join_lookup(purchases, buyers, "user_id"), skus.drop("count"), "sku_id"
    )
    estimator = ALS(implicitPrefs=True, **_ALS_PARAMS).setNumBlocks(num_blocks)
    return estimator.fit(interactions.selectExpr("user", "item", "1F AS rating"))


def recommend(
    model: ALSModel,
    purchases: DataFrame,
    buyers: DataFrame,
    skus: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each buyer's `top_n` unpurchased products by predicted rating.

    A buyer with n purchased products excludes at most n candidates, so n + `top_n` are enough.
    Buyers are bucketed by n so that a heavy buyer doesn't inflate everyone else's candidate list.
    """
    bucketed = buyers.withColumn(
        "most", F.pow(8, F.ceil(F.log2("count") / 3)).cast("int")
    )
    rankings = union_by_name(
        model.recommendForUserSubset(
            bucketed.filter(F.col("most") == max_count), max_count + top_n
        )
        for (max_count,) in bucketed.select("most").distinct().collect()
    )
    candidates = rankings.select("user", F.inline("recommendations"))
    return _top_unowned_skus(
        join_lookup(candidates, buyers, "user"), purchases, skus, top_n
    )


def recommend_best_sellers(
    purchases: DataFrame, buyers: DataFrame, skus: DataFrame, top_n: int
) -> DataFrame:
    """Return the baseline: each buyer's top unpurchased products by buyer count, then `sku_id`."""
    counts = skus.select("sku_id", (-F.col("count")).alias("fewer"))
    ranking = with_window_measures(
        counts, [], ["fewer", "sku_id"], 1, item=preceding_sum(F.lit(1))
    )
    candidates = buyers.withColumn(
        "item", F.explode(F.sequence(F.lit(0), F.col("count") + top_n - 1))
    )
    return _top_unowned_skus(
        candidates.withColumn("rating", -F.col("item")), purchases, ranking, top_n
    )


def _top_unowned_skus(
    candidates: DataFrame, purchases: DataFrame, skus: DataFrame, top_n: int
) -> DataFrame:
    with_sku_ids = join_lookup(
        candidates, skus.select("item", "sku_id"), "item", "inner"
    )
    unpurchased = with_sku_ids.join(purchases, ["user_id", "sku_id"], "left_anti")
    return get_top_n_per_key(
        unpurchased, ["user_id"], [F.desc("rating"), F.asc("sku_id")], top_n
    )


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the buyers who purchased at least one of their recommended products in `holdout`."""
    hits = recommendations.join(holdout, ["user_id", "sku_id"], "left_semi")
    return hits.select("user_id").distinct().count()


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    top_n: int = 10,
    report: ReportCallback = log_report,
) -> DataFrame:
    """Train on the sales before `cutoff` and store recommendations for every buyer in that period.

    Later sales are held out, and used only to report hits for the model and a best-seller baseline.
    """
    output = warehouse_dir(spark, output)
    table = Table(spark, output, RECOMMENDATIONS)
    sales = read_sales(spark, data_dir).withColumn("past", F.col("dt") < cutoff)
    deduplicated = sales.select("user_id", "sku_id", "past").dropna().distinct()
    with Staged(deduplicated, owned=F.count_if("past")) as purchases:
        train = purchases.rows.filter("past")
        holdout = purchases.rows.filter("NOT past")
        buyers, skus = run_concurrently(
            spark,
            lambda: store(
                index_by_frequency(train, "user_id", "user"), BUYER_INDEX, output
            ).read(),
            lambda: store(
                index_by_frequency(train, "sku_id", "item"), SKU_INDEX, output
            ).read(),
        )
        recommendations = baseline = recommend_best_sellers(train, buyers, skus, top_n)
        if purchases.stats["owned"]:
            model = save_and_load(
                fit_als_model(train, buyers, skus), output, "sku_tastes"
            )
            recommendations = recommend(model, train, buyers, skus, top_n)
        _, baseline_hits = run_concurrently(
            spark,
            lambda: table.replace(recommendations),
            lambda: count_hits(baseline, holdout),
        )
        metrics = {
            "hits": count_hits(table.read(), holdout),
            "baseline_hits": baseline_hits,
        }
    report_metrics(spark, output, "sku_recommendations", metrics, report)
    return table.read()
