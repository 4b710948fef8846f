"""Corpus table schemas and preprocessing steps shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.joins import join_lookup
from tillflow.session import settings
from tillflow.sources.inputs import input_path
from tillflow.sources.scratch import Staged

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stage(df: DataFrame, **aggregates: Column) -> Staged:
    """Materialise an intermediate result to shared storage and clean up its shuffle files.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    with settings(df.sparkSession, _LOW_DISK_CONF):
        return Staged(df, **aggregates)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row with the greatest `text` and dropping null ids.

    Ties are broken by the row's JSON representation. Duplicate ids are rare, so an initial check
    for them shuffles only the ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row["text"], F.to_json(row))).alias("row")
    keyed_rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    return keyed_rows.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts`, then keep one row per `doc_id` using `deduplicate_by_id`."""
    return deduplicate_by_id(select_texts(docs))


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign each document to one of `n_folds` stable folds by the CRC-32 of its id as a string."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` labelled documents, returning `doc_id`, `text` and `label`.

    Sampling uses a hash of the id, so it is independent of partitioning, and it happens before any
    text is read. Conflicting labels resolve to the maximum.
    """
    valid_labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    matched_labels = join_lookup(
        valid_labels,
        select_texts(docs).select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    sampled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    sample = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
