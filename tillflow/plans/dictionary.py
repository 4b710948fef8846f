"""Word discovery and title indexing for the sales search's Chinese dictionary."""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import collect_distinct_days
from tillflow.operators.joins import semi_join
from tillflow.operators.orders import get_latest_records
from tillflow.operators.segmenting import (
    WordCriteria,
    filter_titles_containing_any,
    discover_words,
    filter_valid_words,
    segment_titles,
)
from tillflow.operators.series import union_by_name
from tillflow.plans.records import read_sales
from tillflow.session import warehouse_dir
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import Staged
from tillflow.sources.table import REMOVED, Table, TableSpec, store

TITLE_TERMS = TableSpec(
    "title_terms",
    "dt date, term string, order_detail_id string",
    tracking="written_ns bigint",
    day="dt",
    key=("dt", "term", "order_detail_id"),
    version=("written_ns",),
)
INDEXED_WORDS = TableSpec("title_terms_dictionary", "word string")


def build_title_index(
    sale_titles: DataFrame, dictionary: DataFrame, warehouse: str
) -> Table:
    """Build an inverted index of sale titles, tokenized with `dictionary`.

    `sale_titles` must have `dt`, `order_detail_id` and `title` columns.
    """
    with Staged(filter_valid_words(dictionary)) as words:
        postings = segment_titles(sale_titles, words.rows).withColumn(
            "written_ns", F.lit(0)
        )
        index = store(postings, TITLE_TERMS, warehouse)
        store(words.rows, INDEXED_WORDS, warehouse)
    return index


def update_title_index(
    sale_titles: DataFrame, dictionary: DataFrame, warehouse: str
) -> DataFrame:
    """Update the stored index to match `dictionary` and return the added and `removed` postings.

    Only titles containing an added or removed word are re-tokenized. The dictionary is written
    last, so the update is idempotent and a rerun completes an interrupted run.
    """
    index = Table(sale_titles.sparkSession, warehouse, TITLE_TERMS)
    indexed_words = Table(sale_titles.sparkSession, warehouse, INDEXED_WORDS)
    with (
        Staged(filter_valid_words(dictionary)) as words,
        Staged(
            _diff_rows(indexed_words.read(), words.rows, "word").select("word")
        ) as changed_words,
        Staged(
            filter_titles_containing_any(sale_titles, changed_words.rows),
            days=collect_distinct_days("dt"),
        ) as affected,
    ):
        stored_postings = index.published(affected.stats["days"])
        old_postings = semi_join(
            stored_postings, affected.rows, ["order_detail_id"], hot_keys=False
        )
        new_postings = segment_titles(affected.rows, words.rows)
        changes = Staged(_diff_rows(old_postings, new_postings, "order_detail_id")).rows
        index.upsert(changes.withColumn("written_ns", F.lit(time.time_ns())))
        indexed_words.replace(words.rows)
    return changes


def _diff_rows(before: DataFrame, after: DataFrame, partition_col: str) -> DataFrame:
    """Return the symmetric difference of two row sets, flagging rows from `before` as `removed`.

    Repartitioning by `partition_col` colocates the few rows that share each value, which improves
    compression.
    """
    combined = union_by_name(
        [
            before.withColumn(REMOVED, F.lit(True)),
            after.withColumn(REMOVED, F.lit(False)),
        ]
    )
    row_window = Window.partitionBy(
        partition_col, *(name for name in before.columns if name != partition_col)
    )
    with_counts = combined.repartition(partition_col).withColumn(
        "sides", F.count("*").over(row_window)
    )
    return with_counts.filter("sides = 1").drop("sides")


def search_dictionary_reindex(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    indexed_until: datetime = datetime(2024, 2, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Update the title index for the current dictionary and return the sales whose terms changed.

    If the index doesn't exist, it is first built from the words added before `indexed_until`.
    """
    output = warehouse_dir(spark, output)
    dictionary = read_input(spark, data_dir, "search_words")
    titles = get_latest_records(read_input(spark, data_dir, "line_titles"))
    sales = read_sales(spark, data_dir).select("order_detail_id", "dt")
    sale_titles = sales.join(
        titles.selectExpr("id AS order_detail_id", "title"), "order_detail_id"
    )
    with Staged(sale_titles) as staged_titles:
        if not Table(spark, output, TITLE_TERMS).days():
            initial_dictionary = dictionary.filter(
                F.col("added_at") < F.lit(indexed_until)
            )
            build_title_index(staged_titles.rows, initial_dictionary, output)
        changes = update_title_index(staged_titles.rows, dictionary, output)
    is_removed, term = F.col(REMOVED), F.col("term")
    return changes.groupBy("order_detail_id", "dt").agg(
        F.sort_array(F.collect_list(F.when(is_removed, term))).alias("terms_removed"),
        F.sort_array(F.collect_list(F.when(~is_removed, term))).alias("terms_added"),
    )


def search_word_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    criteria: WordCriteria = WordCriteria(),
) -> DataFrame:
    """Find candidate Chinese words in the titles that are missing from the dictionary.

    The candidates are also written, one per line, to a new directory in `<output>/proposed_words`.
    """
    titles, known_words = (
        read_input(spark, data_dir, name) for name in ("line_titles", "search_words")
    )
    candidates = discover_words(titles, known_words, criteria)
    output_dir = f"{warehouse_dir(spark, output)}/proposed_words/{uuid.uuid4().hex}"
    candidates.select("word").orderBy("word").write.text(output_dir)
    return candidates
