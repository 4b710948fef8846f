"""The models outperform their baselines on held-out data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import run_sql
from tests.tables import make_df, collect_sorted
from tillflow.definitions import definition
from tillflow.models.abuse import coupon_abuse_model
from tillflow.models.forecast import hourly_order_forecast
from tillflow.models.recommendations import sku_recommendations
from tillflow.models.returns import device_return_model
from tillflow.models.segments import buyer_segments
from tillflow.models.training import compute_ranking_metrics
from tillflow.plans.records import read_sales


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.1")


def copy_with_replaced_table(
    data_dir: str, target_dir: Path, table: str, sql: str
) -> str:
    """Symlink the input tables into `target_dir`, replacing `table` with the result of `sql`."""
    for path in Path(data_dir).iterdir():
        if path.stem != table:
            (target_dir / path.name).symlink_to(path)
    pq.write_table(run_sql(sql, data_dir), target_dir / f"{table}.parquet")
    return str(target_dir)


def assert_rows_approx_equal(left, right):
    left, right = collect_sorted(left), collect_sorted(right)
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-9
    )


def answer(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def pairwise_auc(scores: dict, labels: dict) -> float:
    positives, negatives = (
        np.array([scores[key] for key in labels if labels[key] == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_ranking_metrics_distinguish_nearly_equal_scores(spark):
    scored_df = make_df(spark, "chance double, label int", [(0.5 + 1e-12, 1), (0.5, 0)])
    assert compute_ranking_metrics(scored_df, "chance")["auc"] == 1


def test_ranking_metrics_count_ties_as_half(spark):
    scored_df = make_df(
        spark, "chance double, label int", [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
    )
    expected = {"positives": 2, "negatives": 2, "auc": 3.5 / 4, "mean_chance": 0.5}
    assert compute_ranking_metrics(scored_df, "chance") == pytest.approx(expected)


def test_abuse_model_meets_holdout_auc_without_label_leakage(spark, data_dir, tmp_path):
    metrics = {}
    scores_df = coupon_abuse_model(
        spark, data_dir, str(tmp_path), report=metrics.update
    )
    holdout_sql = """SELECT mid, abusive FROM device_reviews SEMI JOIN event_logs USING (mid)
        WHERE reviewed_at >= '2024-03-04 00:00:00+00'"""
    auc = pairwise_auc(
        dict(collect_sorted(scores_df, "mid", "score")),
        dict(answer(holdout_sql, data_dir)),
    )
    assert auc > 0.85 and metrics["auc"] == pytest.approx(auc)
    assert list(tmp_path.glob("models/coupon_abuse/*/metadata"))

    flipped_labels_sql = """SELECT * REPLACE (if(reviewed_at < '2024-03-04 00:00:00+00', abusive, 1 - abusive)
        AS abusive) FROM device_reviews"""
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path, "device_reviews", flipped_labels_sql
    )
    assert_rows_approx_equal(scores_df, coupon_abuse_model(spark, modified_dir))


def test_return_model_meets_auc_and_calibration_targets_without_leakage(
    spark, data_dir, tmp_path
):
    metrics = {}
    predictions_df = device_return_model(spark, data_dir, report=metrics.update)
    holdout_sql = """SELECT DISTINCT mid FROM startup_logs
        WHERE epoch_ms(ts)::DATE BETWEEN '2024-02-22' AND '2024-02-28'"""
    predicted = dict(collect_sorted(predictions_df, "mid", "return_chance"))
    returned_devices = set(answer(holdout_sql, data_dir))
    labels = {mid: (mid,) in returned_devices for mid in predicted}
    auc = pairwise_auc(predicted, labels)
    assert auc > 0.8 and metrics["auc"] == pytest.approx(auc)
    assert np.mean([*predicted.values()]) == pytest.approx(
        np.mean([*labels.values()]), abs=0.07
    )

    pre_cutoff_sql = "FROM startup_logs WHERE ts < epoch_ms(TIMESTAMP '2024-02-22')"
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path, "startup_logs", pre_cutoff_sql
    )
    assert_rows_approx_equal(predictions_df, device_return_model(spark, modified_dir))


def test_forecast_halves_mean_baseline_error_without_leakage(spark, data_dir, tmp_path):
    metrics = {}
    forecast_df = hourly_order_forecast(spark, data_dir, report=metrics.update)
    assert (
        forecast_df.where("forecast >= 0").select("dt", "hour").distinct().count()
        == 168
    )
    orders_sql = (
        f"SELECT create_date, create_hour FROM ({definition('order_store_backfill')})"
    )
    hourly_counts = Counter(answer(orders_sql, data_dir))
    train_order_dates = [
        day for day, _ in hourly_counts.elements() if day < date(2024, 2, 22)
    ]
    baseline = len(train_order_dates) / (24 * len(set(train_order_dates)))
    outcomes = [
        (hourly_counts[day, hour], predicted)
        for day, hour, predicted in collect_sorted(forecast_df)
    ]
    error = sum(abs(actual - predicted) for actual, predicted in outcomes)
    assert error < 0.5 * sum(abs(actual - baseline) for actual, _ in outcomes)
    assert metrics["error"] == pytest.approx(error)

    doubled_orders_sql = """FROM order_info UNION ALL SELECT * REPLACE (-seq AS seq, 'extra' || id AS id)
        FROM order_info WHERE create_time >= '2024-02-22'"""
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path, "order_info", doubled_orders_sql
    )
    assert_rows_approx_equal(forecast_df, hourly_order_forecast(spark, modified_dir))


def test_forecast_handles_stale_history(spark, samples):
    forecast_df = hourly_order_forecast(
        spark, str(samples / "sf0.01"), cutoff=date(2030, 1, 1)
    )
    assert sum(predicted for *_, predicted in collect_sorted(forecast_df)) > 100


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, data_dir, tmp_path
):
    metrics = {}
    purchased_by_user = defaultdict(set)
    holdout_purchases = set()
    recommendations = collect_sorted(
        sku_recommendations(spark, data_dir, report=metrics.update)
    )
    sales_sql = f"""SELECT user_id, sku_id, dt < '2024-02-22'
        FROM ({definition("sale_detail_backfill")})
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL"""
    for user, sku, is_before_cutoff in answer(sales_sql, data_dir):
        if is_before_cutoff:
            purchased_by_user[user].add(sku)
        else:
            holdout_purchases.add((user, sku))
    buyer_counts = Counter(sku for skus in purchased_by_user.values() for sku in skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_recommendations = {
        (user, sku)
        for user in purchased_by_user
        for sku in islice(
            (sku for sku in ranked_skus if sku not in purchased_by_user[user]), 10
        )
    }
    hits = len(
        {user for user, _, sku in recommendations if (user, sku) in holdout_purchases}
    )
    baseline_hits = len(
        {user for user, _ in baseline_recommendations & holdout_purchases}
    )
    assert hits > 1.2 * baseline_hits > 200
    assert (metrics["hits"], metrics["baseline_hits"]) == (hits, baseline_hits)

    remapped_users_sql = """SELECT * REPLACE (if(create_time >= '2024-02-22', user_id || '0', user_id)
        AS user_id) FROM order_info"""
    modified_dir = copy_with_replaced_table(
        data_dir, tmp_path, "order_info", remapped_users_sql
    )
    assert collect_sorted(sku_recommendations(spark, modified_dir)) == recommendations


def test_recommends_up_to_ten_unpurchased_skus_per_buyer(spark, awkward_dir):
    train_df = read_sales(spark, awkward_dir).where(f"dt < '{date(2024, 2, 22)}'")
    purchases = set(collect_sorted(train_df.select("user_id", "sku_id").dropna()))
    recommendations = collect_sorted(sku_recommendations(spark, awkward_dir))
    assert {row[0] for row in recommendations} <= {user for user, _ in purchases}
    for user in {user for user, _ in purchases}:
        candidate_skus = {sku for _, sku in purchases if (user, sku) not in purchases}
        user_rows = [row for row in recommendations if row[0] == user]
        assert [rank for _, rank, _ in user_rows] == list(
            range(1, min(10, len(candidate_skus)) + 1)
        )
        assert len({sku for _, _, sku in user_rows} & candidate_skus) == len(user_rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_match_nearest_centroid(spark, samples, scale):
    buyers_pdf = buyer_segments(spark, str(samples / scale)).toArrow().to_pandas()
    features = np.log1p(
        buyers_pdf[["recency_days", "order_count", "order_amount"]]
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = buyers_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.97
