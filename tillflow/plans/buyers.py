"""Buyer reports: profile history, level at purchase, channel attribution and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_US
from tillflow.functions.values import money_total, parse_time
from tillflow.operators.joins import join_as_of, join_lookup
from tillflow.operators.ordered import (
    compute_exact_quantiles,
    next_value,
    previous_value,
    with_window_measures,
    preceding_sum,
)
from tillflow.operators.orders import aggregate_buyer_totals
from tillflow.operators.series import explode_rows
from tillflow.plans.records import read_orders, read_users
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import columns_ddl
from tillflow.sources.scratch import Staged
from tillflow.sources.table import TableSpec, store

_PROFILE_COLUMNS = ["login_name", "user_level", "birthday", "gender"]

USER_HISTORY = TableSpec(
    "user_history",
    f"id string, version_no int, {columns_ddl(_PROFILE_COLUMNS)}, valid_from timestamp, valid_to timestamp",
    key=("id", "version_no"),
)


def user_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 user history: one row per profile change, with its validity interval."""
    records = read_input(spark, data_dir, "user_info").filter(F.col("id").isNotNull())
    records = records.distinct().withColumn("arrived_us", F.unix_micros("arrived_at"))
    window_kwargs = {
        "key": ["id"],
        "order": ["arrived_us", "seq"],
        "stretch": 60 * SECOND_US,
    }
    profile = F.struct(*_PROFILE_COLUMNS)
    changes = with_window_measures(
        records, **window_kwargs, before=previous_value(profile)
    ).filter(~profile.eqNullSafe(F.col("before")))
    measures = {
        "earlier": preceding_sum(F.lit(1)),
        "valid_to": next_value(F.col("arrived_at")),
    }
    with Staged(changes.drop("before")) as staged_changes:
        versions = with_window_measures(
            staged_changes.rows, **window_kwargs, **measures
        ).withColumns(
            {
                "version_no": (F.col("earlier") + 1).cast("int"),
                "valid_from": F.col("arrived_at"),
            }
        )
        return store(versions, USER_HISTORY, output).published()


def order_buyer_level_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the buyer's level as of order creation and their current level."""
    orders = read_orders(spark, data_dir).select("id", "user_id", "create_time")
    versions = read_input(spark, data_dir, "user_info").selectExpr(
        "id AS user_id", "arrived_at", "seq", "user_level"
    )
    orders_with_level = join_as_of(
        orders, versions, "user_id", parse_time("create_time"), "arrived_at"
    )
    current_levels = read_users(spark, data_dir).selectExpr(
        "id AS user_id", "user_level AS level_now"
    )
    return join_lookup(orders_with_level, current_levels, "user_id").selectExpr(
        "id AS order_id",
        "user_id",
        "found IS NOT NULL AS known_then",
        "found.user_level AS level_then",
        "level_now",
    )


def channel_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by day and channel, using last-touch attribution on the buyer's launches."""
    orders = read_orders(spark, data_dir).selectExpr(
        "user_id", "create_time", "create_date AS dt", "total_amount"
    )
    launches = read_input(spark, data_dir, "startup_logs").selectExpr(
        "uid AS user_id", "ts", "seq", "ch"
    )
    return (
        join_as_of(
            orders,
            launches,
            "user_id",
            parse_time("create_time"),
            F.timestamp_millis("ts"),
        )
        .groupBy("dt", F.col("found").isNotNull().alias("attributed"), "found.ch")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            money_total("total_amount").alias("order_amount"),
        )
    )


def buyer_value_scores(
    spark: SparkSession, data_dir: str, grades: int = 5
) -> DataFrame:
    """Score each buyer from 1 to `grades` on recency, frequency and monetary value (RFM).

    Instead of ranking all buyers, compute the exact quantile boundaries and compare each buyer
    against them. Equal values get the same score.
    """
    buyers = Staged(aggregate_buyer_totals(read_orders(spark, data_dir))).rows
    measures = {
        "recency_score": F.unix_date("last_dt"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("order_amount") * 100,
    }
    measures = {name: value.cast("decimal(28,0)") for name, value in measures.items()}
    values = buyers.select(
        explode_rows({"measure": name, "value": v} for name, v in measures.items())
    )
    boundaries = dict(
        compute_exact_quantiles(values, ["measure"], "value", grades)
        .select("measure", "cuts")
        .collect()
    )
    scores = {
        name: sum(
            ((value > boundary).cast("int") for boundary in boundaries.get(name, [])),
            F.lit(1),
        )
        for name, value in measures.items()
    }
    return buyers.withColumns(
        {**scores, "order_amount": F.col("order_amount").cast("double")}
    )
