"""Sales: order lines joined with their order and its buyer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import age_on
from tillflow.functions.values import parse_day
from tillflow.operators.joins import join_as_of, join_lookup, semi_join

UNKNOWN = "unknown"
BUYER_COLUMNS = ("user_gender", "user_age", "user_level", "buyer_version")

# Demographic bands used to group buyers in reports.
BANDS = {"age": ("<20", "20-29", ">=30", UNKNOWN), "gender": ("M", "F", UNKNOWN)}


@dataclass(frozen=True)
class StreamJoinConfig:
    """Settings for the stream-stream join of orders and order lines.

    Attributes:
        wait_seconds: Maximum gap between the two arrival times, in either direction.
        spread: Number of salt buckets per order id. The order is replicated to each bucket. This
            must stay the same for the life of a checkpoint.
    """

    wait_seconds: int = 3600
    spread: int = 4

    def __post_init__(self) -> None:
        if self.wait_seconds < 0 or self.spread < 1:
            raise ValueError("wait_seconds must be at least 0 and spread at least 1")


def _select_order_columns(
    orders: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return orders.selectExpr(
        "id AS order_id",
        "seq AS order_seq",
        "row_no AS order_row",
        "arrived_at AS order_arrived_at",
        "unix_micros(arrived_at) AS order_arrived_us",
        "order_status",
        "create_time",
        "user_id",
        "province_id",
        "create_date AS dt",
        *extra_cols,
    )


def _select_line_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "id AS order_detail_id",
        "order_id",
        "live",
        "seq AS line_seq",
        "row_no AS line_row",
        "arrived_at AS line_arrived_at",
        "sku_id",
        "sku_name",
        "sku_price",
        "sku_num",
    )


def join_sales(
    orders: DataFrame, lines: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join `lines` to `orders` regardless of arrival time, giving one sale per matched line.

    `extra_cols` lists additional order columns to include in the result.
    """
    return join_lookup(
        _select_line_columns(lines),
        _select_order_columns(orders, extra_cols),
        "order_id",
        "inner",
    )


def join_by_arrival_time(
    orders: DataFrame,
    lines: DataFrame,
    config: StreamJoinConfig = StreamJoinConfig(),
    how: str = "inner",
) -> DataFrame:
    """Join each line message to its order's messages that arrived within `config.wait_seconds`.

    On watermarked streams, the time bound lets Spark evict expired messages from the state store.
    Streams get no adaptive skew handling, so lines are salted. The line's order id is returned as
    `line_order_id`.
    """
    salts = F.sequence(F.lit(0), F.lit(config.spread - 1))
    replicated_orders = _select_order_columns(orders).withColumn(
        "order_salt", F.explode(salts)
    )
    salted_lines = (
        _select_line_columns(lines)
        .withColumnRenamed("order_id", "line_order_id")
        .withColumn(
            "line_salt", F.pmod(F.hash("line_seq", "line_row"), F.lit(config.spread))
        )
    )
    max_gap = F.expr(f"INTERVAL {config.wait_seconds} SECONDS")
    order_arrival = F.col("order_arrived_at")
    join_condition = (
        (F.col("order_id") == F.col("line_order_id"))
        & (F.col("order_salt") == F.col("line_salt"))
        & F.col("line_arrived_at").between(
            order_arrival - max_gap, order_arrival + max_gap
        )
    )
    return replicated_orders.join(salted_lines, join_condition, how).drop("line_salt")


def _with_buyer_columns(sales: DataFrame, version: Column) -> DataFrame:
    return sales.withColumns(
        {
            "user_gender": F.col("found.gender"),
            "user_age": age_on("dt", parse_day("found.birthday")),
            "user_level": F.col("found.user_level"),
            "buyer_version": version.cast("array<bigint>"),
        }
    ).drop("found")


def with_current_buyer(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Add the buyer's gender, level and age on `dt`. `users` must have one row per id."""
    buyers = users.select(
        F.col("id").alias("user_id"),
        F.struct("gender", "birthday", "user_level").alias("found"),
    )
    return _with_buyer_columns(join_lookup(sales, buyers, "user_id"), F.lit(None))


def with_buyer_as_of_arrival(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Add the buyer's gender, level and age from the user version as of the order's arrival.

    `buyer_version` orders the results when a sale is recomputed after more user versions arrive.
    """
    tiebreakers = ["live", "seq", "row_no"]
    versions = user_versions.select(
        F.col("id").alias("user_id"),
        "gender",
        "birthday",
        "user_level",
        "arrived_at",
        *tiebreakers,
    )
    versions = semi_join(versions, sales, ["user_id"])
    order_arrival = F.timestamp_micros("order_arrived_us")
    matched = join_as_of(
        sales, versions, "user_id", order_arrival, "arrived_at", tiebreakers
    )
    version = F.array(
        F.unix_micros("found.arrived_at"),
        *(F.col("found")[name].cast("bigint") for name in tiebreakers),
    )
    return _with_buyer_columns(matched, F.when(F.col("found").isNotNull(), version))


def buyer_bands() -> dict[str, Column]:
    """Return an expression for the buyer's band in each dimension of `BANDS`."""
    age = F.col("user_age")
    gender = F.col("user_gender")
    under_twenty, twenties, thirty_plus, _ = BANDS["age"]
    age_band = (
        F.when(age < 20, under_twenty)
        .when(age < 30, twenties)
        .when(age >= 30, thirty_plus)
    )
    return {
        "age": age_band.otherwise(UNKNOWN),
        "gender": F.when(gender.isin(*BANDS["gender"]), gender).otherwise(UNKNOWN),
    }
