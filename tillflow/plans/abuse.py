"""Coupon abuse reports: alert episodes, rule backtesting, revenue at risk and linked devices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.values import money_total, parse_time
from tillflow.operators.alerts import (
    CouponRule,
    find_alerted_accounts,
    find_alert_runs,
    build_alert_episodes,
    stage_candidate_events,
)
from tillflow.operators.graph import (
    find_connected_components,
    compute_shortest_distances,
)
from tillflow.operators.joins import join_lookup
from tillflow.operators.pairs import find_cooccurring_pairs
from tillflow.operators.series import explode_rows, union_by_name
from tillflow.plans.records import read_events, read_launches, read_orders
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import COUPON
from tillflow.sources.scratch import Staged


def alert_episodes(
    spark: SparkSession, data_dir: str, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Return one row per coupon abuse episode instead of one alert per minute."""
    return build_alert_episodes(
        stage_candidate_events(read_events(spark, data_dir), rule.min_accounts).rows,
        rule,
    )


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (60, 300, 900),
    thresholds: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Backtest the coupon rule against manual reviews for each window length and threshold.

    All thresholds are checked against a device's peak account count, so the rule runs only once
    per window length.
    """
    events = stage_candidate_events(read_events(spark, data_dir), min(thresholds)).rows
    alert_runs = (
        find_alert_runs(
            events, CouponRule(seconds, min_accounts=min(thresholds))
        ).select("mid", F.col("accounts").alias(f"peak_{seconds}"))
        for seconds in windows
    )
    reviews = read_input(spark, data_dir, "device_reviews").select("mid", "abusive")
    reviews_and_runs = union_by_name([reviews, *alert_runs])
    devices = reviews_and_runs.groupBy("mid").agg(
        *(F.max(name).alias(name) for name in reviews_and_runs.columns[1:])
    )

    def build_metrics(seconds: int, threshold: int) -> dict[str, object]:
        is_flagged = F.coalesce(f"peak_{seconds}", F.lit(0)) >= threshold
        return {
            "window_seconds": seconds,
            "min_accounts": threshold,
            "flagged": F.count_if(is_flagged),
            "confirmed": F.count_if(is_flagged & (F.col("abusive") == 1)),
            "cleared": F.count_if(is_flagged & (F.col("abusive") == 0)),
            "missed": F.count_if(~is_flagged & (F.col("abusive") == 1)),
        }

    return devices.agg(
        explode_rows(build_metrics(*params) for params in product(windows, thresholds))
    )


def alerted_account_orders(
    spark: SparkSession, data_dir: str, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Return revenue at risk: each account's order count and amount since its first alert."""
    with stage_candidate_events(
        read_events(spark, data_dir), rule.min_accounts
    ) as events:
        accounts = Staged(find_alerted_accounts(events.rows, rule)).rows
    orders = read_orders(spark, data_dir).select(
        F.col("user_id").alias("uid"),
        F.unix_millis(parse_time("create_time")).alias("created_ts"),
        "total_amount",
    )
    at_risk_orders = join_lookup(orders, accounts, "uid", "inner").filter(
        "created_ts >= flagged_ts"
    )
    return (
        union_by_name([accounts, at_risk_orders])
        .groupBy(*accounts.columns)
        .agg(
            F.count("created_ts").alias("order_count"),
            money_total("total_amount").alias("order_amount"),
        )
    )


def _read_claim_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_events(spark, data_dir).filter(F.col("evid") == COUPON)
    return Staged(claims.select("mid", "uid").dropna().distinct()).rows


def device_pairs_sharing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device pairs that share at least two coupon-claiming accounts."""
    union_size = F.col("groups_a") + F.col("groups_b") - F.col("shared")
    return find_cooccurring_pairs(
        _read_claim_edges(spark, data_dir).toDF("item", "group")
    ).select(
        F.col("item_a").alias("mid_a"),
        F.col("item_b").alias("mid_b"),
        F.col("shared").alias("shared_accounts"),
        F.col("groups_a").alias("accounts_a"),
        F.col("groups_b").alias("accounts_b"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def coupon_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the device-account graph formed by coupon claims.

    Each account is first contracted into its device with the smallest ID. This leaves only the
    devices that share an account to be connected, usually a small fraction of all devices.
    """
    edges = _read_claim_edges(spark, data_dir)
    account_nodes = edges.groupBy("uid").agg(F.min("mid").alias("node"))
    labels = find_connected_components(
        join_lookup(edges, account_nodes, "uid", "inner").selectExpr(
            "mid AS a", "node AS b"
        )
    )
    devices = edges.selectExpr(
        "'device' AS member_kind", "mid AS member_id", "mid AS node"
    )
    accounts = account_nodes.selectExpr(
        "'account' AS member_kind", "uid AS member_id", "node"
    )
    labelled = join_lookup(devices.distinct().unionByName(accounts), labels, "node")
    members = Staged(labelled.withColumn("label", F.coalesce("label", "node"))).rows
    rings = members.groupBy("label").agg(
        F.min("node").alias("ring_id"),
        F.count_if(F.col("member_kind") == "device").alias("ring_devices"),
        F.count_if(F.col("member_kind") == "account").alias("ring_accounts"),
    )
    return join_lookup(members, rings, "label", "inner").drop("node", "label")


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-account hops from each device to the nearest confirmed abusive device."""
    edges = read_launches(spark, data_dir).select("mid", "uid").dropna().distinct()
    abusive_devices = read_input(spark, data_dir, "device_reviews").filter(
        "abusive = 1"
    )
    distances = compute_shortest_distances(
        edges.toDF("item", "group"), abusive_devices.selectExpr("mid AS item")
    )
    return distances.selectExpr("item AS mid", "hops", "source AS nearest_source")
