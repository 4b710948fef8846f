"""PII detection with weak supervision, implemented with DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus.
The weighted votes become training labels for a classifier, which then scores every candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import select_deduplicated_texts, stage
from tillflow.llm.pii_rules import (
    PII_KINDS,
    CANDIDATE_PATTERNS,
    shape_features,
    labeler_votes,
    is_well_formed,
)
from tillflow.llm.weak_supervision import (
    combine_votes,
    estimate_reliabilities,
    fit_logistic,
)
from tillflow.operators.series import explode_rows

_CONTEXT_CHARACTERS = 40
_MIN_CARD_DIGITS = 13
_BASE_PRIOR = 0.99


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over votes and shape features, with the estimated labeler reliabilities."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame, prior: float = 0.1) -> SpanClassifier:
        """Fit on all `candidates`. `prior` is the probability that a candidate with no votes is PII.

        Base spans get a prior close to 1. Otherwise, on a corpus where most candidates are not PII,
        the best fit would treat every positive vote as wrong.

        Only the count of each feature combination is collected. The labelers limit the number of
        combinations to a few tens of thousands, regardless of corpus size.
        """
        labelers = list(labeler_votes())
        feature_names = [*labelers, *shape_features()]
        rows = sorted(candidates.groupBy(*feature_names, "base").count().collect())
        table = np.array(rows, float).reshape(-1, len(feature_names) + 2)
        features = table[:, :-2]
        votes = table[:, : len(labelers)]
        counts = table[:, -1]
        priors = np.where(table[:, -2], _BASE_PRIOR, prior)
        reliabilities = estimate_reliabilities(votes, counts, priors)
        weights = fit_logistic(
            features, combine_votes(votes, reliabilities, priors), counts
        )
        return cls(
            dict(zip(labelers, reliabilities.tolist())),
            dict(zip(feature_names, weights.tolist())),
        )

    def chance(self) -> Column:
        """Return the probability that a candidate is PII."""
        return 1 / (
            1
            + F.exp(-sum(F.col(name) * weight for name, weight in self.weights.items()))
        )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each `doc_id` with its PII `spans`, sorted by kind in `PII_KINDS` order, then by start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a probability (`chance`)
    and a `base` flag. Base spans are well-formed emails, IP addresses, card numbers and
    international phone numbers, and are always included. Other candidates are included if their
    probability exceeds `threshold` and they overlap no base span. If no `classifier` is given, one
    is fitted on `docs`.

    Null or empty texts have no spans. Rows without a `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the text that sorts last. Other columns are ignored. Empty
    input produces empty output.
    """
    texts = select_deduplicated_texts(docs)
    candidates = stage(propose_spans(texts)).rows
    probability = (classifier or SpanClassifier.fit(candidates)).chance()
    accepted = candidates.withColumn("chance", probability).filter(
        F.col("base") | (probability > threshold)
    )

    forward_window = Window.partitionBy("doc_id").orderBy("start", F.desc("base"))
    backward_window = Window.partitionBy("doc_id").orderBy(F.desc("start"))
    prev_base_end = F.max(F.when(F.col("base"), F.col("end"))).over(forward_window)
    next_base_start = F.min(F.when(F.col("base"), F.col("start"))).over(backward_window)
    overlaps = (prev_base_end > F.col("start")) | (next_base_start < F.col("end"))
    span = F.struct("kind", "start", "end", "chance", "base").alias("span")
    sortable_span = F.struct(
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span
    )
    spans_by_doc = (
        accepted.withColumn("kept", F.col("base") | ~F.coalesce(overlaps, F.lit(False)))
        .filter("kept")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    all_docs = texts.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return all_docs.withColumn("spans", F.coalesce("spans", F.array()))


def propose_spans(texts: DataFrame) -> DataFrame:
    """Return each pattern's leftmost non-overlapping matches with offsets, votes and shape features.

    Spark's regex extraction doesn't return match offsets. They are computed by splitting the text
    on the pattern and taking a running sum of the gap and match lengths.
    """
    hint_columns = {
        hint: f"hint_{n}"
        for n, hint in enumerate(sorted({p.hint for p in CANDIDATE_PATTERNS}))
    }

    def extract_matches(
        kind: str, base: bool, hint: str, pattern: str
    ) -> dict[str, object]:
        values = F.when(
            F.col(hint_columns[hint]), F.regexp_extract_all("text", F.lit(pattern), 0)
        )
        return {"kind": kind, "base": base, "pattern": pattern, "values": values}

    def add_context(value: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        return F.struct(
            index.alias("place"),
            value.alias("value"),
            (F.length(before) + F.length(value)).alias("advance"),
            F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "kind", "base").orderBy("place")
    )
    matches = (
        texts.withColumns(
            {name: F.col("text").rlike(hint) for hint, name in hint_columns.items()}
        )
        .select(
            "doc_id",
            "text",
            explode_rows(extract_matches(*rule) for rule in CANDIDATE_PATTERNS),
        )
        .filter(F.size("values") > 0)
        .withColumn("gaps", F.split("text", F.col("pattern")))
        .select("doc_id", "kind", "base", F.inline(F.transform("values", add_context)))
        .withColumn("end", end)
        .filter((F.col("kind") != "card") | (F.length("value") >= _MIN_CARD_DIGITS))
    )
    return matches.select(
        "doc_id",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (F.col("base") & is_well_formed()).alias("base"),
        *(
            feature.alias(name)
            for name, feature in (labeler_votes() | shape_features()).items()
        ),
    )
