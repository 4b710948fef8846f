"""Reports that run the corpus operators on a directory of tables, replacing text with digests.

Each report takes a Spark session and the data directory, and covers every row of its input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.chat import expand_conversations, recover_conversations
from tillflow.llm.corpus import assign_fold, read_table
from tillflow.llm.decontamination import summarise_contamination
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.language import fit_language_model
from tillflow.llm.packing import pack
from tillflow.llm.pii import find_personal_data
from tillflow.llm.pii_rules import BASE_PII_KINDS
from tillflow.llm.quality import fit_quality_model
from tillflow.llm.simhash import find_near_duplicates
from tillflow.llm.substring_dedup import remove_repeated_windows
from tillflow.llm.suffix_dedup import remove_repeated_bytes
from tillflow.llm.tokenizing import tokenize

_TOKENIZER_FILE = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 13-word windows duplicated from earlier documents."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document as 50-byte strings duplicated from earlier documents."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return summarise_contamination(docs, benchmark)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack `docs` with the word-level tokenizer in `tokenizer_dir` or `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    return pack(tokenize(docs, tokenizer_path, _END_OF_DOCUMENT_ID, by_word=True))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 2,048-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and training targets."""
    recovered = recover_conversations(expand_conversations(turns, keep_unanswered=True))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return recovered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality, excluding the `held_out` 20% from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold("doc_id", 5) == 0
    scored = fit_quality_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
