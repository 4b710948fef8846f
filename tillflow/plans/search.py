"""Dashboard sales search: queries by day and keyword, buyer facets and the inverted index."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import collect_distinct_days
from tillflow.functions.values import MONEY, money_total, sum_or_zero
from tillflow.operators.joins import join_lookup
from tillflow.operators.orders import line_amount
from tillflow.operators.sales import BANDS, buyer_bands
from tillflow.operators.search import (
    filter_by_whole_terms,
    find_lines_by_terms,
    filter_by_keyword,
    page,
    build_postings,
    rank_by_score,
    with_bm25_score,
)
from tillflow.plans.records import read_sales, read_sales_with_buyers
from tillflow.plans.responses import DEFAULT_DAY, to_json_response, write_response
from tillflow.session import warehouse_dir
from tillflow.sources.history import add_history, backfill
from tillflow.sources.schemas import CATEGORY_NAMES
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table, store
from tillflow.sources.warehouse import SALE_TERMS, SALES

_GRID_KEY = ["user_id", "sku_id", "dt"]
_REPORT_SCHEMA = """total bigint,
    stat array<struct<
        title: string, options: array<struct<name: string, value: bigint, share: double>>
    >>,
    detail array<struct<hit_no: bigint, order_detail_id: string>>"""


def search_response(
    spark: SparkSession,
    warehouse: str,
    day: date,
    keyword: str = "",
    offset: int = 0,
    size: int = 10,
) -> DataFrame:
    """Search one day's stored sales: `{"total": ..., "stat": [age, gender], "detail": [...]}`.

    `total` and `stat` cover all hits, and `detail` contains one page of full sale records.
    """
    hits = filter_by_keyword(Table(spark, warehouse, SALES).published([day]), keyword)

    def build_facet(title: str, band: Column) -> Column:
        options = (
            F.struct(
                F.lit(name).alias("name"),
                F.count_if(band == name).alias("value"),
                F.try_divide(F.count_if(band == name), F.count("*")).alias("share"),
            )
            for name in BANDS[title]
        )
        return F.struct(F.lit(title).alias("title"), F.array(*options).alias("options"))

    facets = F.array(
        *(build_facet(title, band) for title, band in buyer_bands().items())
    )
    sorted_hits = F.sort_array(F.collect_list(F.struct("hit_no", *hits.columns)))
    detail = page(hits, ["order_detail_id"], offset, size).agg(sorted_hits).scalar()
    summary = hits.agg(F.count("*").alias("total"), facets.alias("stat"))
    return summary.select(
        to_json_response(F.struct("total", "stat", detail.alias("detail")))
    )


def sale_search_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
    keyword: str = "smart lamp",
    offset: int = 0,
    size: int = 10,
) -> DataFrame:
    """Build the sales table, write a search response and return it flattened into rows."""
    output = warehouse_dir(spark, output)
    add_history(read_sales_with_buyers(spark, data_dir), SALES, output)
    response = search_response(spark, output, day, keyword, offset, size)

    def build_row(
        section: Column | str, name: Column | str, value: Column, share: Column | None
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(name).alias("name"),
            value.alias("value"),
            F.lit(share).cast("double").alias("share"),
        )

    def build_facet_rows(facet: Column) -> Column:
        title = facet["title"]
        return F.transform(
            facet["options"],
            lambda opt: build_row(title, opt["name"], opt["value"], opt["share"]),
        )

    sections = F.concat(
        F.array(build_row("total", "hits", F.col("body.total"), None)),
        F.flatten(F.transform("body.stat", build_facet_rows)),
        F.transform(
            "body.detail",
            lambda hit: build_row(
                "detail", hit["order_detail_id"], hit["hit_no"], None
            ),
        ),
    )
    return write_response(response, output, "search", _REPORT_SCHEMA).select(
        F.inline(sections)
    )


def sale_search_page(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    keyword: str = "",
    offset: int = 10,
    size: int = 10,
) -> DataFrame:
    """Search one day's sales directly in the record tables; return a page with the total hits."""
    sales = read_sales_with_buyers(spark, data_dir).filter(F.col("dt") == day)
    hits = Staged(
        filter_by_keyword(sales, keyword).select(
            *"order_detail_id order_id user_id sku_id sku_name".split(),
            F.col("sku_price").cast("double"),
            *"user_gender user_level user_age".split(),
        )
    )
    total = F.lit(hits.stats["count"]).cast("bigint").alias("total")
    page_rows = page(hits.rows, ["order_detail_id"], offset, size)
    return page_rows.select("hit_no", total, *hits.rows.columns)


def sale_term_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the inverted index from title terms to line ids and return daily term statistics.

    The index has one row per term and line, sorted by term, so frequent terms don't produce
    oversized rows and lookups read few data pages.
    """
    index = backfill(
        build_postings(read_sales(spark, data_dir)), SALE_TERMS, output
    ).read()
    return index.groupBy("dt", "term").agg(
        F.count("*").alias("sale_count"),
        F.count_distinct("sku_id").alias("products"),
        F.min("order_detail_id").alias("first_line_id"),
    )


def search_indexed_sales(
    spark: SparkSession, warehouse: str, keyword: str, day: date | None = None
) -> DataFrame:
    """Return stored sales whose title contains every term of `keyword` as a whole word.

    Searches all days unless `day` is given. Only the sales partitions with hits in the term index
    are read. The index and sales table aren't updated atomically, so each hit is rechecked against
    its current title.
    """
    index = Table(spark, warehouse, SALE_TERMS).read([day] if day else None)
    hits = Staged(find_lines_by_terms(index, keyword), days=collect_distinct_days("dt"))
    sales = Table(spark, warehouse, SALES).published(hits.stats["days"])
    return filter_by_whole_terms(
        sales.join(hits.rows, "order_detail_id", "left_semi"), keyword
    )


def build_search_grid(
    spark: SparkSession,
    warehouse: str,
    catalogue: DataFrame,
    keyword: str,
    day: date | None = None,
) -> DataFrame:
    """Aggregate `search_indexed_sales` hits by buyer, product and day, with product attributes."""
    totals = (
        search_indexed_sales(spark, warehouse, keyword, day)
        .withColumn("sku_price", F.col("sku_price").cast(MONEY))
        .groupBy(*_GRID_KEY)
        .agg(
            sum_or_zero("sku_num").alias("sku_num"),
            F.count_distinct("order_id").alias("order_count"),
            money_total(line_amount()).alias("order_amount"),
        )
    )
    product_cols = ["spu_id", "sku_tm_id", *CATEGORY_NAMES]
    enriched = join_lookup(totals, catalogue.select("sku_id", *product_cols), "sku_id")
    return enriched.select(
        *_GRID_KEY, *product_cols, "sku_num", "order_count", "order_amount"
    )


def grid_response(
    spark: SparkSession,
    warehouse: str,
    catalogue: DataFrame,
    keyword: str,
    day: date | None = None,
    offset: int = 0,
    size: int = 10,
) -> DataFrame:
    """Return one page of the search grid from the stored index: `{"total": ..., "rows": [...]}`."""
    grid = build_search_grid(spark, warehouse, catalogue, keyword, day)
    sorted_hits = F.sort_array(F.collect_list(F.struct("hit_no", *grid.columns)))
    page_rows = page(grid, _GRID_KEY, offset, size).agg(sorted_hits).scalar()
    total = grid.agg(F.count("*").alias("total"))
    return total.select(to_json_response(F.struct("total", page_rows.alias("rows"))))


def sale_search_all_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keyword: str = "floor lamp",
) -> DataFrame:
    """Build the sales table and its term index, then search the full history using the index."""
    output = warehouse_dir(spark, output)
    sales = add_history(read_sales_with_buyers(spark, data_dir), SALES, output)
    store(build_postings(sales.read()), SALE_TERMS, output)
    return search_indexed_sales(spark, output, keyword)


def sale_search_relevance(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    keyword: str = "银色smart desk lamp",
    dictionary: Sequence[str] = ("银色", "desk lamp", "floor lamp"),
    offset: int = 0,
    size: int | None = None,
) -> DataFrame:
    """Return one day's sales matching a free-text `keyword`, ranked by BM25 title relevance.

    Rare terms are weighted above common ones, and phrases in `dictionary` are treated as terms.
    All matches are returned unless paginated with `offset` and `size`.
    """
    columns = ["order_detail_id", "order_id", "sku_id", "sku_name"]
    with Staged(
        read_sales(spark, data_dir).filter(F.col("dt") == day).select(*columns)
    ) as sales:
        scored = Staged(with_bm25_score(sales.rows, keyword, dictionary)).rows
    ranked = rank_by_score(scored, "order_detail_id").filter(F.col("hit_no") > offset)
    return ranked if size is None else ranked.filter(F.col("hit_no") <= offset + size)
