"""Search over sales: keyword filtering, pagination, an inverted index and relevance ranking."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import join_lookup
from tillflow.operators.json_objects import with_column_computed_once
from tillflow.operators.ordered import with_window_measures, preceding_sum
from tillflow.sources.scratch import Staged

_SEPARATORS = "[ \t\r\n　]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

_TASKS_PER_SCORE = 256


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_keyword(keyword: str) -> list[str]:
    """Split a keyword on whitespace into distinct terms, lowercasing ASCII letters."""
    return sorted(set(keyword.translate(_ASCII_LOWER).split()))


def filter_by_keyword(sales: DataFrame, keyword: str) -> DataFrame:
    """Keep the sales whose title contains every term of `keyword`, ignoring ASCII case."""
    for term in tokenize_keyword(keyword):
        sales = sales.filter(ascii_lower("sku_name").contains(term))
    return sales


def page(
    hits: DataFrame, order: Sequence[Column | str], offset: int, size: int
) -> DataFrame:
    """Skip `offset` hits in `order` and return the next `size`, with their rank in `hit_no`.

    Each task keeps only its top `offset + size` hits, and only the returned page is numbered.
    """
    if offset < 0 or size < 1:
        raise ValueError("offset must be at least 0 and size at least 1")
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return hits.orderBy(*order).offset(offset).limit(size).withColumn("hit_no", rank)


def rank_by_score(hits: DataFrame, id_col: str) -> DataFrame:
    """Rank all `hits` by descending `score` in `hit_no`, without moving them to one partition.

    Ties are broken by a hash of the unique column `id_col`, which also salts frequent scores.
    """
    base_bucket = -F.round(F.col("score") * 1e9).cast("bigint") * _TASKS_PER_SCORE
    bucketed = hits.withColumn(
        "_part", base_bucket + F.pmod(F.xxhash64(id_col), F.lit(_TASKS_PER_SCORE))
    )
    ranked = with_window_measures(
        bucketed, [], ["_part", id_col], 1, ahead=preceding_sum(F.lit(1))
    )
    return ranked.select((F.col("ahead") + 1).alias("hit_no"), *hits.columns)


def _tokenize_title() -> Column:
    return F.array_distinct(
        F.array_remove(F.split(ascii_lower("sku_name"), _SEPARATORS), "")
    )


def _tokenize_for_index(keyword: str) -> list[str]:
    """Tokenize a keyword with the same rules as titles."""
    terms = sorted(set(re.split(_SEPARATORS, keyword.translate(_ASCII_LOWER))) - {""})
    if not terms:
        raise ValueError("the keyword has no terms")
    return terms


def build_postings(sales: DataFrame) -> DataFrame:
    """Explode each sale into one row per distinct `term` in its title."""
    return sales.withColumn("term", F.explode(_tokenize_title()))


def filter_by_whole_terms(sales: DataFrame, keyword: str) -> DataFrame:
    """Keep the sales whose title contains every term of `keyword` as a whole token."""
    return sales.filter(
        F.size(F.array_except(F.lit(_tokenize_for_index(keyword)), _tokenize_title()))
        == 0
    )


def find_lines_by_terms(index: DataFrame, keyword: str) -> DataFrame:
    """Return `dt` and `order_detail_id` for lines with a posting for every term of `keyword`."""
    terms = _tokenize_for_index(keyword)
    match_counts = (
        index.filter(F.col("term").isin(terms)).groupBy("dt", "order_detail_id").count()
    )
    return match_counts.filter(F.col("count") == len(terms)).drop("count")


def words(text: Column, dictionary: Sequence[str] = ()) -> Column:
    """Split mixed Chinese and Latin text into lowercase tokens, keeping duplicates.

    Chinese has no spaces, so it is tokenized into character unigrams and bigrams, which lets any
    part of a phrase match. Phrases in `dictionary` are emitted as additional tokens, so a title
    with the whole phrase ranks above one that only has its parts.
    """
    lowercased = F.lower(text)
    patterns = [r"(\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+)", r"(?=(\p{IsHan}{2}))"]
    phrases = sorted(
        {phrase.lower() for phrase in dictionary if phrase}, key=len, reverse=True
    )
    if phrases:
        patterns.append(f"(?=({'|'.join(map(re.escape, phrases))}))")
    return F.concat(
        *(F.regexp_extract_all(lowercased, F.lit(pattern)) for pattern in patterns)
    )


def with_bm25_score(
    sales: DataFrame, keyword: str, dictionary: Sequence[str] = ()
) -> DataFrame:
    """Keep the sales whose title shares a token with `keyword`, and add their BM25 `score`.

    Each distinct title is tokenized and scored as one document, regardless of its number of sales.
    """
    distinct_titles = sales.select("sku_name").dropna().distinct()
    query_terms = words(F.lit(keyword), dictionary)
    titles = Staged(
        with_column_computed_once(
            distinct_titles, "words", words(F.col("sku_name"), dictionary)
        ).select(
            "sku_name",
            F.size("words").alias("length"),
            F.filter("words", lambda word: F.array_contains(query_terms, word)).alias(
                "shared"
            ),
        ),
        mean_length=F.avg("length"),
    )
    term_freqs = (
        titles.rows.withColumn("word", F.explode("shared"))
        .groupBy("sku_name", "length", "word")
        .agg(F.count("*").alias("repeats"))
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("titles"))
    idf = F.log1p(
        (titles.stats["count"] - F.col("titles") + 0.5) / (F.col("titles") + 0.5)
    )
    relative_length = F.try_divide("length", F.lit(titles.stats["mean_length"]))
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    term_score = (
        idf * F.col("repeats") * (_BM25_K1 + 1) / (F.col("repeats") + length_norm)
    )
    # Sum as decimals so that equally relevant titles tie exactly and pagination is stable.
    score = F.sum(term_score.cast("decimal(18,9)")).cast("double")
    scores = (
        join_lookup(term_freqs, doc_freqs, "word", "inner")
        .groupBy("sku_name")
        .agg(score.alias("score"))
    )
    return join_lookup(sales, scores, "sku_name", "inner")
