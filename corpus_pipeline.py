"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the input table
directory. All stages except the last filter rows and leave every column unchanged.

Every stage treats null text as empty, drops rows with a null `doc_id`, deduplicates on `doc_id`
by keeping the row with the greatest text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.corpus import deduplicate_by_id, read_table, stage
from tillflow.llm.decontamination import find_leaks
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.language import fit_language_model
from tillflow.llm.queries import pack_documents
from tillflow.llm.simhash import find_near_duplicates


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` column and drop the documents it rejects.

    A document is rejected if it contains no letters or its prediction has low confidence.
    """
    return _exclude_documents(
        docs,
        fit_language_model(docs).identify(deduplicate_by_id(docs)).filter("rejected"),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest `doc_id`."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each connected component of SimHash near-duplicates."""
    components_df = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return _exclude_documents(docs, components_df.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, transform in STAGES:
        previous = staged
        staged = stage(transform(spark, docs, sf_dir))
        docs = staged.rows
        if previous:
            previous.release()
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ids, staged so Spark knows their size and avoids shuffling text if small."""
    return deduplicate_by_id(docs).join(
        stage(excluded_df.select("doc_id")).rows, "doc_id", "left_anti"
    )
