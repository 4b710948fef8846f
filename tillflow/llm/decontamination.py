"""Detect short benchmark items in long training documents, using DataFrame functions.

An item has leaked into a document if the document contains most of its word shingles. MinHash
estimates Jaccard similarity, which for a given containment decreases as the document grows.
As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, here into powers of
two, and the signature length is chosen separately for each pair of partitions.

Signatures use bottom-k MinHash: a set's k smallest values under a single hash function.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import select_deduplicated_texts, stage
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import Staged

_WORD = r"[\p{L}\p{M}\p{N}]+"
_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 64
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ContainmentRule:
    """Matching criteria and recall target for leak detection.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items are matched as a whole.
        threshold: Minimum fraction of the item's distinct shingles that the document must contain.
        miss_chance: Maximum false-negative probability of the signatures at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingle_words must be positive, threshold and miss_chance in (0, 1]"
            )

    def signature_length(
        self, max_doc_shingles: Column, min_item_shingles: Column
    ) -> Column:
        """Return the signature length k for a pair of document and item size partitions.

        A leaked item shares s of the document's n shingles. Each is in the bottom k with
        probability k / n, so the probability of missing them all is at most (1 - k / n) ** s.
        """
        overlap = F.greatest(min_item_shingles * self.threshold, F.lit(1.0))
        return F.ceil(
            max_doc_shingles * (1 - F.exp(math.log(self.miss_chance) / overlap))
        ).cast("int")


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return `doc_id`, `item_id` and the exact `containment` for each item found in a document.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and
    whitespace. Texts that are null or have no words never match. Items that share an `item_id` are
    treated as variants of one item, and the best match is returned. Documents are deduplicated by
    `doc_id`, keeping the greatest text and dropping null ids. Other columns are ignored.
    """
    return _find_leaks_in_texts(select_deduplicated_texts(docs), items, rule)


def summarise_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Aggregate `find_leaks` results per document, including clean documents.

    Returns `doc_id`, `contaminated`, `n_items`, and the maximum `containment` of the leaked items,
    which is 0 for a clean document. If `items` is empty, all documents are clean.
    """
    texts = select_deduplicated_texts(docs)
    leaks = _find_leaks_in_texts(texts, items, rule).groupBy("doc_id")
    leak_stats = leaks.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return texts.join(leak_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0D) AS containment",
    )


def _find_leaks_in_texts(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    with _stage_item_shingles(items, rule) as benchmark, stage(
        _find_candidates(texts, benchmark, rule)
    ) as candidates:
        candidate_docs = texts.join(candidates.rows, "doc_id").withColumn(
            "words", _words("text")
        )
        return stage(_verify_candidates(candidate_docs, benchmark, rule)).rows


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _shingles() -> Column:
    """Return all shingles of `width` consecutive `words` as space-separated strings."""
    count = F.size("words") - F.col("width") + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, "width"), " ")
    )


def _sorted_hashes(widths: list[int]) -> Column:
    """Compute sorted, distinct hashes of `width`-word shingles from the word hashes in `codes`."""
    hashes = F.array().cast("array<long>")
    for width in widths:
        hash_args = ", ".join(f"codes[at + {offset}]" for offset in range(width))
        shingle_hashes = F.expr(
            f"transform(sequence(0, size(codes) - {width}), at -> xxhash64({hash_args}))"
        )
        condition = (F.col("width") == width) & (F.size("codes") >= width)
        hashes = F.when(condition, shingle_hashes).otherwise(hashes)
    return F.sort_array(F.array_distinct(hashes))


def _hash_words(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _stage_item_shingles(items: DataFrame, rule: ContainmentRule) -> Staged:
    """Stage one row per distinct item variant (`wording`), with its shingles and size partition."""
    tokenised = items.select(
        F.col("item_id").cast("long"), _words("text").alias("words")
    ).distinct()
    shingled = (
        tokenised.filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(rule.shingle_words)))
        .withColumns(
            {"codes": _hash_words("words"), "shingles": F.array_distinct(_shingles())}
        )
        .select(
            F.xxhash64("item_id", "words").alias("wording"),
            "item_id",
            "width",
            "shingles",
            _sorted_hashes(list(range(1, rule.shingle_words + 1))).alias("hashes"),
            F.pow(2, F.floor(F.log2(F.size("shingles")))).alias("least_shingles"),
        )
    )
    row_bytes = (
        F.octet_length(F.array_join("shingles", ""))
        + F.size("shingles") * _BYTES_PER_ENTRY
    )
    return stage(
        shingled,
        widths=F.collect_set("width"),
        least_shingles=F.coalesce(F.min("least_shingles"), F.lit(1.0)),
        bytes=F.coalesce(F.sum(row_bytes), F.lit(0)),
    )


def _join_item_entries(
    rows: DataFrame, entries: DataFrame, benchmark: Staged, join_keys: list[str]
) -> DataFrame:
    """Join item entries, broadcasting if the benchmark's measured size is small, else shuffling."""
    if benchmark.stats["bytes"] <= _BROADCAST_BYTES:
        return rows.join(F.broadcast(entries), join_keys)
    return join_lookup(rows, entries, join_keys, "inner")


def _find_candidates(
    texts: DataFrame, benchmark: Staged, rule: ContainmentRule
) -> DataFrame:
    """Find candidate item variants (`wordings`) by signature, per document and shingle width."""
    widths = sorted(benchmark.stats["widths"]) or [rule.shingle_words]
    max_doc_shingles = F.col("most_shingles")
    max_k = rule.signature_length(
        max_doc_shingles, F.lit(benchmark.stats["least_shingles"])
    )
    # Exploding a one-element array acts as an optimisation barrier: Catalyst can't inline the
    # expression into a filter or a lambda, where it would be recomputed for every element.
    hashed = (
        texts.select(
            "doc_id", F.explode(F.array(_hash_words(_words("text")))).alias("codes")
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .select(
            "doc_id",
            "width",
            F.explode(F.array(_sorted_hashes(widths))).alias("hashes"),
        )
        .filter(F.size("hashes") > 0)
        .withColumn("most_shingles", F.pow(2, F.ceil(F.log2(F.size("hashes")))))
    )
    signatures = hashed.select(
        "doc_id",
        "width",
        "most_shingles",
        F.element_at("hashes", F.least(max_k, F.size("hashes"))).alias("reach"),
        F.posexplode(F.slice("hashes", 1, max_k)).alias("place", "hash"),
    )
    index = benchmark.rows.select(
        "wording", "least_shingles", F.explode("hashes").alias("hash")
    )
    in_signature = F.col("place") < rule.signature_length(
        max_doc_shingles, F.col("least_shingles")
    )
    matches = (
        _join_item_entries(signatures, index, benchmark, ["hash"])
        .groupBy("doc_id", "width", "reach", "wording")
        .agg(F.count("*").alias("hits"), F.bool_or(in_signature).alias("proposed"))
        .filter("proposed")
    )
    # A signature contains every document hash up to its maximum (`reach`), so any unmatched item
    # hash in that range is guaranteed to be missing from the document.
    n_missing = F.size(
        F.filter("hashes", lambda value: value <= F.col("reach"))
    ) - F.col("hits")
    is_candidate = (
        n_missing <= (1 - rule.threshold) * F.size("hashes") + _ROUNDING_TOLERANCE
    )
    return (
        _join_item_entries(
            matches, benchmark.rows.select("wording", "hashes"), benchmark, ["wording"]
        )
        .filter(is_candidate)
        .groupBy("doc_id", "width")
        .agg(F.collect_list("wording").alias("wordings"))
    )


def _verify_candidates(
    candidate_docs: DataFrame, benchmark: Staged, rule: ContainmentRule
) -> DataFrame:
    """Compute exact containment on the shingle strings and keep pairs that meet the threshold."""
    doc_shingles = candidate_docs.select(
        "doc_id", "wordings", F.explode(F.array(_shingles())).alias("held")
    )
    pairs = doc_shingles.select(
        "doc_id", "held", F.explode("wordings").alias("wording")
    )
    item_shingles = benchmark.rows.select("wording", "item_id", "shingles")
    containment = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return (
        _join_item_entries(pairs, item_shingles, benchmark, ["wording"])
        .groupBy("doc_id", "item_id")
        .agg(F.max(containment).alias("containment"))
        .filter(F.col("containment") >= rule.threshold - _ROUNDING_TOLERANCE)
    )
