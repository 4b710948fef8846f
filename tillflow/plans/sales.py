"""Sales reports by buyer, province, product, category and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.values import MONEY, money_total, sum_or_zero
from tillflow.operators.joins import join_lookup
from tillflow.operators.orders import line_amount
from tillflow.operators.pairs import find_cooccurring_pairs
from tillflow.operators.sales import UNKNOWN, buyer_bands, with_current_buyer
from tillflow.operators.series import explode_rows, union_by_name
from tillflow.operators.versions import get_top_n_per_key
from tillflow.plans.records import (
    read_lines,
    read_sales,
    read_sales_with_buyers,
    read_users,
)
from tillflow.plans.responses import to_json_response
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import CATEGORY_IDS, CATEGORY_NAMES, columns_ddl
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table, TableSpec, store
from tillflow.sources.warehouse import PROVINCE_UNITS

BUYER_SKU_SUMMARY = TableSpec(
    "buyer_sku_summary",
    f"""user_id string, sku_id string, dt date, user_gender string, user_age int, user_level string,
    order_price {MONEY}, sku_name string, sku_tm_id string,
    {columns_ddl(CATEGORY_IDS + CATEGORY_NAMES)}, spu_id string,
    sku_num bigint, order_count bigint, order_amount decimal(31,2)""",
    day="dt",
    key=("dt", "user_id", "sku_id"),
)


def buyer_age_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales counts and shares by buyer age band and by gender."""
    bands = explode_rows(
        {"dimension": name, "band": band} for name, band in buyer_bands().items()
    )
    daily_total = F.sum("sale_count").over(Window.partitionBy("dt", "dimension"))
    return (
        read_sales_with_buyers(spark, data_dir)
        .select("dt", bands)
        .groupBy("dt", "dimension", "band")
        .agg(F.count("*").alias("sale_count"))
        .withColumn("share", F.col("sale_count") / daily_total)
    )


def province_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per province for the map, grouping unknown provinces into one extra row."""
    units_sold = (
        read_sales(spark, data_dir)
        .groupBy("province_id")
        .agg(F.sum("sku_num").alias("units"))
    )
    return _build_province_map(units_sold, read_input(spark, data_dir, "provinces"))


def read_province_map(
    spark: SparkSession, warehouse: str, provinces: DataFrame
) -> DataFrame:
    """Read units sold per province from the sales job's stored totals, without scanning sales."""
    return _build_province_map(
        Table(spark, warehouse, PROVINCE_UNITS).published(), provinces
    )


def map_response(
    spark: SparkSession, warehouse: str, provinces: DataFrame
) -> DataFrame:
    """Return the live map of units sold per province: `[{"name": ..., "value": ...}, ...]`."""
    regions = F.sort_array(F.collect_list(F.struct("name", "value")))
    return read_province_map(spark, warehouse, provinces).agg(to_json_response(regions))


def _build_province_map(units_sold: DataFrame, provinces: DataFrame) -> DataFrame:
    is_known_province = F.col("province_name").isNotNull()
    return (
        union_by_name([join_lookup(units_sold, provinces, "province_id"), provinces])
        .groupBy(
            F.when(is_known_province, F.col("province_id")).alias("province_id"),
            F.coalesce("province_name", F.lit(UNKNOWN)).alias("name"),
        )
        .agg(sum_or_zero("units").alias("value"))
    )


def buyer_sku_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the search grid's table: totals per buyer, product and day, with their attributes."""
    totals = (
        read_sales(spark, data_dir)
        .groupBy("user_id", "sku_id", "dt")
        .agg(
            F.max("sku_price").alias("order_price"),
            sum_or_zero("sku_num").alias("sku_num"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero(line_amount()).alias("order_amount"),
        )
    )
    with_buyer = with_current_buyer(totals, read_users(spark, data_dir))
    summary = join_lookup(with_buyer, read_input(spark, data_dir, "sku_info"), "sku_id")
    return store(summary, BUYER_SKU_SUMMARY, output).published()


def top_skus_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` products by sales amount."""
    totals = (
        read_sales(spark, data_dir)
        .dropna(subset="sku_id")
        .groupBy("dt", "sku_id")
        .agg(
            sum_or_zero("sku_num").alias("units"),
            sum_or_zero(line_amount()).alias("amount"),
        )
    )
    top_skus = get_top_n_per_key(
        totals, ["dt"], [F.desc("amount"), F.asc("sku_id")], top_n
    )
    return join_lookup(
        top_skus, read_input(spark, data_dir, "sku_info"), "sku_id"
    ).select(
        "dt", "place", "sku_id", "sku_name", "units", F.col("amount").cast("double")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, amount, orders and buyers by category level; `depth` 0 is the grand total."""
    catalogue = read_input(spark, data_dir, "sku_info").select("sku_id", *CATEGORY_IDS)
    depth = len(CATEGORY_IDS) - F.bit_count(F.grouping_id())
    return (
        join_lookup(read_sales(spark, data_dir), catalogue, "sku_id")
        .withColumn("amount", line_amount())
        .rollup(*CATEGORY_IDS)
        .agg(
            depth.alias("depth"),
            sum_or_zero("sku_num").alias("units"),
            money_total("amount").alias("amount"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select("depth", *CATEGORY_IDS, "units", "amount", "order_count", "buyers")
    )


def brand_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each brand's buyers who bought it in more than one order."""
    brands = read_input(spark, data_dir, "sku_info").select("sku_id", "sku_tm_id")
    return (
        join_lookup(read_sales(spark, data_dir), brands, "sku_id")
        .dropna(subset=["sku_tm_id", "user_id"])
        .groupBy("sku_tm_id", "user_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("came_back"))
        .groupBy("sku_tm_id")
        .agg(
            F.count("*").alias("buyers"), F.count_if("came_back").alias("repeat_buyers")
        )
        .withColumn("repurchase_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    lines = read_lines(spark, data_dir).selectExpr(
        "sku_id AS item", "order_id AS `group`"
    )
    basket_items = Staged(lines.dropna().distinct()).rows
    basket_count = basket_items.agg(F.count_distinct("group")).scalar()
    marginal_product = F.col("groups_a").cast("double") * F.col("groups_b")
    return find_cooccurring_pairs(basket_items).select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        F.col("shared").alias("together"),
        F.col("groups_a").alias("baskets_a"),
        F.col("groups_b").alias("baskets_b"),
        (F.col("shared").cast("double") * basket_count / marginal_product).alias(
            "lift"
        ),
    )
