"""Score document quality with boosted trees trained on full-text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.blocks import (
    Columns,
    Words,
    find_equal_runs,
    flatten_to_bytes,
    map_blocks,
    segment_sums,
)
from tillflow.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from tillflow.llm.corpus import sample_labelled_docs, select_texts

_PROSE_MARKS = ".,;:'\"()-"

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_mark": _PROSE_MARKS.encode(),
    "exclamation": b"!?",
    "symbol": bytes(
        ord(mark) for mark in string.punctuation if mark not in _PROSE_MARKS
    ),
    "non_ascii": bytes(range(128, 256)),
}


@dataclass(frozen=True)
class QualityModel:
    """A fitted document quality classifier."""

    forest: TreeEnsemble

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the predicted probability of label 1.

        Scores depend only on `text`, with null treated as empty, so identical texts get identical
        scores. Returns one output row per input row.
        """
        forest = self.forest

        def score_block(block: pa.RecordBatch) -> Columns:
            return {
                "doc_id": block["doc_id"],
                "score": forest.chances(_extract_features(block["text"])),
            }

        return map_blocks(select_texts(docs), score_block, "doc_id long, score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Fit a model to predict `labels.quality` (0 or 1) from up to `sample_size` labelled texts.

    Only the sample's features, about 200 bytes per document, are collected to the driver. Null
    labels and labels for unknown documents are ignored, and duplicate rows count once. With no
    labels, every score is 0.5.
    """
    binary_label = (F.col("quality") > 0).cast("int").alias("label")
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", binary_label), sample_size
    )

    def featurize_block(block: pa.RecordBatch) -> Columns:
        features = [row.tobytes() for row in _extract_features(block["text"])]
        return {
            "doc_id": block["doc_id"],
            "label": block["label"],
            "features": features,
        }

    rows = sorted(
        map_blocks(
            sample, featurize_block, "doc_id long, label int, features binary"
        ).collect()
    )
    features = np.array([np.frombuffer(row.features) for row in rows])
    return QualityModel(
        fit_boosted_trees(features, np.array([row.label for row in rows]), config)
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text byte, word and line statistics by name. Ratios with a zero denominator are 0."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.stack(list(text_statistics(texts).values()), axis=1, dtype=np.float64)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    counts = np.diff(offsets)
    keys = np.sort((np.repeat(np.arange(len(counts)), counts) << 32) + codes)
    starts, lengths = find_equal_runs(keys)
    rows = keys[starts] >> 32
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, rows, lengths)
    return _ratio(np.bincount(rows, minlength=len(counts)), counts), _ratio(
        max_counts, counts
    )


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    freqs = _ratio(counts, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(freqs * np.log2(np.where(counts > 0, freqs, 1))).sum(axis=1),
        **{
            f"{name}_share": _ratio(counts[:, list(members)].sum(axis=1), sizes)
            for name, members in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    vocab, codes = words.encoded()

    def average_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return _ratio(
            segment_sums(np.asarray(vocab_values)[codes], words.offsets), words.counts
        )

    lengths = pc.utf8_length(vocab).to_numpy()
    is_alpha = np.asarray(pc.utf8_is_alpha(pc.ascii_trim(vocab, _PROSE_MARKS)))
    distinct_ratio, top_ratio = _repetition_ratios(codes, words.offsets)
    return {
        "words": words.counts,
        "word_length": average_per_text(lengths),
        "plain_word_share": average_per_text(is_alpha),
        "short_word_share": average_per_text(is_alpha & (lengths <= 3)),
        "long_word_share": average_per_text(lengths > 20),
        "shouted_word_share": average_per_text(pc.utf8_is_upper(vocab)),
        "distinct_word_share": distinct_ratio,
        "top_word_share": top_ratio,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    counts = np.diff(offsets)
    sizes = pc.binary_length(lines.values).to_numpy()
    ends_with_period = np.asarray(pc.ends_with(lines.values, "."))
    codes = lines.values.dictionary_encode().indices.to_numpy()
    distinct_ratio, top_ratio = _repetition_ratios(codes, offsets)
    return {
        "lines": counts,
        "line_length": _ratio(segment_sums(sizes, offsets), counts),
        "short_line_share": _ratio(segment_sums(sizes < 30, offsets), counts),
        "finished_line_share": _ratio(segment_sums(ends_with_period, offsets), counts),
        "distinct_line_share": distinct_ratio,
        "top_line_share": top_ratio,
    }
