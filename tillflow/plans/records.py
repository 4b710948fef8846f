"""Record table readers for reports: typed, and deduplicated to one row per order, line and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.activity import with_log_date_and_hour
from tillflow.operators.decoding import with_history_version_columns
from tillflow.operators.orders import clean_lines, clean_orders, get_latest_records
from tillflow.operators.sales import BUYER_COLUMNS, join_sales, with_current_buyer
from tillflow.sources.inputs import read_input


def read_launches(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read launches that have a device id and timestamp, adding `log_date` and `log_hour`.

    Duplicates are kept.
    """
    launches = read_input(spark, data_dir, "startup_logs")
    return with_log_date_and_hour(
        launches.filter("mid IS NOT NULL AND ts IS NOT NULL"), time_zone
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read app events that have a timestamp, including duplicates."""
    return read_input(spark, data_dir, "event_logs").filter("ts IS NOT NULL")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid version of each order, ignoring any newer invalid versions."""
    return get_latest_records(
        clean_orders(
            with_history_version_columns(read_input(spark, data_dir, "order_info"))
        )
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each order line."""
    return get_latest_records(
        clean_lines(
            with_history_version_columns(read_input(spark, data_dir, "order_detail"))
        )
    )


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each user."""
    return get_latest_records(read_input(spark, data_dir, "user_info"))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines joined to their orders, dropping unmatched lines."""
    return join_sales(read_orders(spark, data_dir), read_lines(spark, data_dir))


def read_sales_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales enriched with current buyer attributes, joined per order rather than per line."""
    orders = read_orders(spark, data_dir).withColumn("dt", F.col("create_date"))
    with_buyers = with_current_buyer(orders, read_users(spark, data_dir))
    return join_sales(with_buyers, read_lines(spark, data_dir), BUYER_COLUMNS)
