"""Type conversion, masking and latest-version selection for orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import (
    mask_phone,
    parse_amount,
    parse_quantity,
    parse_time_day,
    sum_or_zero,
)
from tillflow.operators.versions import latest

# Order status codes used by the jobs.
UNPAID = "1"
PAID = "2"
CANCELLED = "5"
REFUNDED = "6"


def clean_orders(records: DataFrame) -> DataFrame:
    """Keep orders with an id and a valid creation time, add date and hour, and mask the phone."""
    return records.withColumns(
        {
            "consignee_tel": mask_phone("consignee_tel"),
            "total_amount": parse_amount("total_amount"),
            "create_date": parse_time_day("create_time"),
            "create_hour": F.substring("create_time", 12, 2),
        }
    ).filter(F.col("id").isNotNull() & F.col("create_date").isNotNull())


def clean_lines(records: DataFrame) -> DataFrame:
    """Keep order lines with an id, and parse `sku_price` and `sku_num` as numbers."""
    numeric_cols = {
        "sku_price": parse_amount("order_price"),
        "sku_num": parse_quantity("sku_num"),
    }
    return (
        records.filter(F.col("id").isNotNull())
        .withColumns(numeric_cols)
        .drop("order_price")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest version of each order, line or user."""
    return latest(records.filter(F.col("id").isNotNull()), ["id"])


def line_amount() -> Column:
    """Return a line's price times quantity as an exact decimal, or null if either is invalid."""
    return F.col("sku_price") * F.col("sku_num").cast("decimal(6,0)")


def aggregate_buyer_totals(orders: DataFrame) -> DataFrame:
    """Compute the last order date, order count and exact total amount per `user_id`."""
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("create_date").alias("last_dt"),
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_amount"),
        )
    )
