"""Dictionary-based word segmentation and new word discovery for unspaced Chinese titles.

A *run* is a maximal sequence of Chinese characters. Most runs recur across titles, so each distinct
run is processed once. The dictionary is joined as a regular table and may be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import join_lookup, semi_join
from tillflow.operators.json_objects import with_column_computed_once
from tillflow.operators.search import ascii_lower
from tillflow.operators.series import explode_rows
from tillflow.session import MOST_LISTED_KEYS
from tillflow.sources.scratch import Staged

_CHINESE_CHAR_RANGE = r"\u4E00-\u9FFF"
_CHINESE_RUN_PATTERN = f"[{_CHINESE_CHAR_RANGE}]+"
_NON_CHINESE_WORD_PATTERN = rf"[\p{{L}}\p{{N}}&&[^{_CHINESE_CHAR_RANGE}]]+"


@dataclass(frozen=True)
class WordCriteria:
    """Thresholds that an n-gram must meet to be proposed as a word.

    Attributes:
        shortest, longest: Minimum and maximum length in characters.
        min_count: Minimum number of occurrences.
        min_cohesion: Minimum pointwise mutual information (PMI) between its two parts, at the
            lowest-scoring split.
        min_freedom: Minimum branching entropy, taking the lower of the left and right sides.
    """

    shortest: int = 2
    longest: int = 6
    min_count: int = 5
    min_cohesion: float = 2.0
    min_freedom: float = 1.5

    def __post_init__(self) -> None:
        if not 2 <= self.shortest <= self.longest:
            raise ValueError("word lengths must be at least 2, and ascend")


def extract_chinese_runs(title: str = "title") -> Column:
    """Extract the runs of Chinese characters from a title."""
    return F.regexp_extract_all(title, F.lit(_CHINESE_RUN_PATTERN), 0)


def filter_valid_words(entries: DataFrame) -> DataFrame:
    """Return the distinct words that can affect segmentation: two or more Chinese characters."""
    return (
        entries.filter(F.col("word").rlike(rf"\A[{_CHINESE_CHAR_RANGE}]{{2,}}\z"))
        .select("word")
        .distinct()
    )


def filter_titles_containing_any(df: DataFrame, words: DataFrame) -> DataFrame:
    """Keep the rows whose `title` contains any of `words`, the output of `filter_valid_words`.

    If only a few of the words occur in the titles, a regex filter is used to avoid shuffling `df`.
    """
    with Staged(
        df.select(F.explode(extract_chinese_runs()).alias("run")).distinct()
    ) as runs:
        matches = Staged(
            _find_dictionary_matches(runs.rows, words)
            .select("run_id", "word")
            .distinct()
        )
    matched_words = [
        row.word
        for row in matches.rows.select("word").distinct().take(MOST_LISTED_KEYS + 1)
    ]
    if len(matched_words) <= MOST_LISTED_KEYS:
        matches.release()
        return df.filter(
            F.col("title").rlike("|".join(matched_words))
            if matched_words
            else F.lit(False)
        )
    title_runs = (
        df.select("title")
        .distinct()
        .withColumn("run", F.explode(extract_chinese_runs()))
    )
    title_run_ids = title_runs.select(F.md5("title").alias("title_id"), _run_id())
    matched_titles = semi_join(title_run_ids, matches.rows, ["run_id"])
    matched_rows = semi_join(
        df.withColumn("title_id", F.md5("title")), matched_titles, ["title_id"]
    )
    return matched_rows.drop("title_id")


def segment_titles(df: DataFrame, words: DataFrame) -> DataFrame:
    """Replace `title` with one row per distinct `term` in it. `df` is read several times.

    Runs are segmented by forward maximum matching against `words`, the output of
    `filter_valid_words`, falling back to single characters. Other alphanumeric sequences are kept
    as whole terms, with ASCII letters lowercased.

    The other columns must identify a title. Terms are shuffled as space-delimited strings and
    exploded into rows only after the last shuffle.
    """
    id_cols = [name for name in df.columns if name != "title"]
    title_runs = df.select(
        *id_cols, F.explode(F.array_distinct(extract_chinese_runs())).alias("run")
    )
    with Staged(title_runs.select("run").distinct()) as runs:
        segmented_runs = Staged(_segment_runs(runs.rows, words)).rows
    chinese_terms = join_lookup(title_runs, segmented_runs, "run", "inner").drop("run")
    other_terms = F.array_join(
        F.regexp_extract_all(ascii_lower("title"), F.lit(_NON_CHINESE_WORD_PATTERN), 0),
        " ",
    )
    return (
        chinese_terms.unionByName(df.select(*id_cols, other_terms.alias("terms")))
        .groupBy(*id_cols)
        .agg(F.array_join(F.collect_set("terms"), " ").alias("terms"))
        .select(
            *id_cols, F.explode(F.array_distinct(F.split("terms", " "))).alias("term")
        )
        .filter(F.col("term") != "")
    )


def discover_words(
    titles: DataFrame, known_words: DataFrame, criteria: WordCriteria = WordCriteria()
) -> DataFrame:
    """Find the n-grams in distinct titles that meet `criteria` and aren't in `known_words`.

    Returns `word`, `occurrences`, `cohesion` (PMI) and `freedom` (branching entropy). Every run
    boundary counts as a unique neighbour.
    """
    runs = (
        titles.select("title")
        .distinct()
        .select(F.explode(extract_chinese_runs()).alias("run"))
    )
    ngrams = _explode_ngrams(
        runs.groupBy("run").count(), range(1, criteria.longest + 2), "count"
    )
    with Staged(
        ngrams.groupBy("word").agg(F.sum("count").alias("count")),
        characters=F.sum(F.when(F.length("word") == 1, F.col("count"))),
    ) as counts:
        candidates = _with_branching_entropy(counts.rows).filter(
            F.length("word").between(criteria.shortest, criteria.longest)
            & (F.col("occurrences") >= criteria.min_count)
            & (F.col("freedom") >= criteria.min_freedom)
        )
        new_candidates = join_lookup(
            candidates, filter_valid_words(known_words), "word", "left_anti"
        )
        frequent_ngrams = counts.rows.filter(F.col("count") >= criteria.min_count)
        scored = _with_cohesion(
            new_candidates, frequent_ngrams, counts.stats["characters"] or 0
        )
        return Staged(scored.filter(F.col("cohesion") >= criteria.min_cohesion)).rows


def _run_id() -> Column:
    return F.unhex(F.md5("run")).alias("run_id")


def _explode_ngrams(
    runs: DataFrame, lengths: Sequence[int], *kept: Column | str
) -> DataFrame:
    """Explode each `run` into n-grams of the given `lengths`: `word`, 0-based `start`, `length`."""
    with_chars = with_column_computed_once(
        runs.select(*kept, "run"), "characters", F.split("run", "")
    )
    return (
        with_chars.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("characters") - 1))
        )
        .withColumn("length", F.explode(F.lit(list(lengths)).cast("array<int>")))
        .filter(F.col("start") + F.col("length") <= F.size("characters"))
        .withColumn(
            "word",
            F.array_join(F.slice("characters", F.col("start") + 1, "length"), ""),
        )
        .drop("run", "characters")
    )


def _find_dictionary_matches(runs: DataFrame, words: DataFrame) -> DataFrame:
    lengths = words.agg(F.collect_set(F.length("word"))).first()[0]
    return join_lookup(
        _explode_ngrams(runs, lengths, _run_id()), words, "word", "left_semi"
    )


def _segment_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Segment each `run` into a space-delimited string of distinct `terms`."""
    # Collect only dictionary matches, longest first at each offset; gaps become single characters.
    match = F.struct("start", (-F.col("length")).alias("minus_length"))
    matches = (
        _find_dictionary_matches(runs, words)
        .groupBy("run_id")
        .agg(F.collect_list(match).alias("steps"))
    )
    sorted_matches = F.sort_array(F.coalesce("steps", F.array()))

    def add_unmatched_chars(acc: Column, end: Column) -> Column:
        unmatched = F.substring("run", acc.next + 1, end - acc.next)
        return F.array_union(acc.terms, F.array_remove(F.split(unmatched, ""), ""))

    def consume_match(acc: Column, candidate: Column) -> Column:
        length = -candidate.minus_length
        word = F.substring("run", candidate.start + 1, length)
        terms = F.array_union(
            add_unmatched_chars(acc, candidate.start), F.array(word)
        ).alias("terms")
        updated_acc = F.struct((candidate.start + length).alias("next"), terms)
        return F.when(candidate.start >= acc.next, updated_acc).otherwise(acc)

    initial_acc = F.struct(
        F.lit(0).alias("next"), F.array().cast("array<string>").alias("terms")
    )
    terms = F.aggregate(
        sorted_matches,
        initial_acc,
        consume_match,
        lambda acc: add_unmatched_chars(acc, F.length("run")),
    )
    runs_with_matches = runs.select("run", _run_id()).join(matches, "run_id", "left")
    return runs_with_matches.select("run", F.array_join(terms, " ").alias("terms"))


def _with_branching_entropy(counts: DataFrame) -> DataFrame:
    """Return each n-gram's `occurrences` and branching entropy (`freedom`).

    Neighbour counts come from the n-grams that are one character longer. Over n occurrences,
    neighbours seen c times each have the entropy ln n - sum(c ln c) / n. Neighbours seen once add
    nothing to that sum, so run boundaries don't need to be counted.
    """
    word = F.col("word")
    count = F.col("count")
    n = F.col("occurrences")
    c_log_c = count * F.log(count)
    zeros = {"occurrences": count * 0, "left": 0.0, "right": 0.0}
    contributions = [
        {"word": word} | zeros | {"occurrences": count},
        {"word": F.right(word, F.length(word) - 1)} | zeros | {"left": c_log_c},
        {"word": F.left(word, F.length(word) - 1)} | zeros | {"right": c_log_c},
    ]
    sums = (
        counts.select(explode_rows(contributions))
        .groupBy("word")
        .agg(*(F.sum(c).alias(c) for c in zeros))
    )
    entropy = F.greatest(
        F.log(n) - F.try_divide(F.greatest("left", "right"), n), F.lit(0.0)
    )
    return sums.select("word", n, entropy.alias("freedom"))


def _with_cohesion(
    candidates: DataFrame, counts: DataFrame, characters: int
) -> DataFrame:
    word, split_pos = F.col("word"), F.col("at")
    splits = candidates.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(word) - 1))
    )
    for side, part in {
        "head": F.left(word, split_pos),
        "tail": F.substr(word, split_pos + 1),
    }.items():
        splits = join_lookup(
            splits.withColumn("part", part), counts.toDF("part", side), "part", "inner"
        )
    count_product = F.col("head").cast("double") * F.col("tail")
    min_pmi = F.min(
        F.log(F.col("occurrences").cast("double") * characters / count_product)
    )
    scored = splits.groupBy(*candidates.columns).agg(min_pmi.alias("cohesion"))
    return scored.select("word", "occurrences", "cohesion", "freedom")
