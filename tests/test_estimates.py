"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.tables import epoch_ms
from tillflow.operators.bloom import build_bloom_filter, with_bloom_membership
from tillflow.plans import estimates
from tillflow.plans.behaviour import page_importance
from tillflow.plans.records import read_events, read_launches, read_orders


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def columns(df, *names):
    return df.select(*names).toArrow().to_pydict().values()


def test_active_devices_are_within_five_percent(spark, data_dir):
    devices_by_day = defaultdict(set)
    for day, mid in zip(*columns(read_launches(spark, data_dir), "log_date", "mid")):
        devices_by_day[day].add(mid)
    actual = estimates.approx_active_devices(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (day, n) for day in sorted(devices_by_day) for n in (1, 7, 30)
    ]
    for end_day, window_days, estimate in actual:
        exact = len(
            set().union(
                *(
                    devices_by_day[day]
                    for day in devices_by_day
                    if 0 <= (end_day - day).days < window_days
                )
            )
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_day = defaultdict(list)
    orders_df = read_orders(spark, data_dir).dropna(subset="total_amount")
    for day, amount in zip(*columns(orders_df, "create_date", "total_amount")):
        amounts_by_day[day].append(float(amount))
    actual = estimates.approx_order_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(amounts_by_day)
    for day, pct, count, amount in actual:
        assert count == len(amounts_by_day[day]) and amount in amounts_by_day[day]
        assert (
            sum(other < amount for other in amounts_by_day[day])
            <= pct / 100 * count + 1
        )
        assert (
            sum(other <= amount for other in amounts_by_day[day])
            >= pct / 100 * count - 1
        )


def test_reports_all_heavy_hitters_and_excludes_infrequent_values(spark, data_dir):
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    names = ["mid", "uid", "itemid"]
    for name, values in zip(names, columns(read_events(spark, data_dir), *names)):
        exact = Counter(value for value in values if value is not None)
        reported = {
            value: count for dimension, value, count in actual if dimension == name
        }
        assert {
            value for value in exact if exact[value] >= 0.002 * exact.total()
        } <= set(reported)
        for value, count in reported.items():
            assert abs(count - exact[value]) <= 0.001 * exact.total() <= exact[value]


def test_seen_devices_have_no_false_negatives(spark, data_dir):
    seen, recent = set(), set()
    for ts, mid in zip(*columns(read_launches(spark, data_dir), "ts", "mid")):
        (seen if ts < epoch_ms(0) else recent).add(mid)
    actual = estimates.approx_seen_devices(spark, data_dir).collect()
    assert sorted(mid for mid, _ in actual) == sorted(recent)
    flagged = {mid for mid, probably_seen in actual if probably_seen}
    assert recent & seen <= flagged
    assert len(flagged - seen) <= 0.02 * len(recent - seen) + 3


def test_bloom_filter_false_positive_rate_is_below_one_percent(spark):
    bloom_filter = build_bloom_filter(spark.range(50_000), "id")
    hits_df = with_bloom_membership(
        spark.range(100_000), "id", bloom_filter, "hit"
    ).filter("hit")
    assert hits_df.filter("id < 50000").count() == 50_000
    assert hits_df.filter("id >= 50000").count() < 500


def test_page_importance_matches_stationary_distribution(spark, data_dir):
    transitions_df = (
        read_events(spark, data_dir).select("seq", "pgid", "npgid").dropna().distinct()
    )
    edge_counts = Counter(zip(*columns(transitions_df, "pgid", "npgid")))
    pages = sorted({page for edge in edge_counts for page in edge})
    weights = np.array([[edge_counts[a, b] for b in pages] for a in pages], dtype=float)
    inbound_counts = weights.sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    coefficients = (
        np.eye(len(pages)) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(pages), 0.15 / len(pages))
    )

    actual = sorted(page_importance(spark, data_dir).collect())
    assert [(row.page, row.moves_in) for row in actual] == list(
        zip(pages, inbound_counts)
    )
    assert [row.importance for row in actual] == pytest.approx(
        expected_scores, abs=1e-9
    )
