"""fastText-style language identification (Joulin et al., 2017) with a reject option.

Each text is represented by the mean embedding of its hashed subwords and classified by a linear
softmax layer. The softmax is calibrated on held-out documents, so a score is the probability that
the prediction is correct and can be compared with a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.blocks import (
    Columns,
    Words,
    sliding_uint64,
    flatten_to_bytes,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from tillflow.llm.corpus import sample_labelled_docs, select_texts

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 4)
_NUM_BUCKETS = 1 << 16
_BAG_DTYPE = np.dtype([("bucket", "<u2"), ("count", "<f4")])
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the language classifier.

    Attributes:
        sample_size: Maximum number of labelled documents to sample. Each uses a few KB of driver
            memory, and at most 400 KB regardless of its length.
        dimensions: Embedding size.
        epochs: Number of passes over the sample, raised if needed to reach `least_steps` updates.
        learning_rate: Initial learning rate, which decays linearly to zero.
    """

    sample_size: int = 5_000
    dimensions: int = 16
    epochs: int = 3
    least_steps: int = 5_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: Language labels the model can predict.
        embeddings: Embedding matrix with one row per subword bucket.
        weights: Linear layer that maps a mean embedding to one logit per language.
        sharpness, half_trust: Calibration parameters. The logits of a text with n subwords are
            scaled by `sharpness * n / (n + half_trust)`, because a mean over few subwords is less
            reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float
    half_trust: float

    def identify(self, docs: DataFrame, min_score: float = 0.6) -> DataFrame:
        """Return `doc_id`, `lang_pred`, the calibrated `score` and `rejected` for each row.

        Predictions scoring below `min_score` are rejected. If a text is null or has no letters, or
        the model has no languages, the result is a rejected `und` with score 0. Ties go to the
        language that sorts first. Predictions use only `text`, with one output row per input row.
        """
        schema = "doc_id long, lang_pred string, score double"
        scored = map_blocks(select_texts(docs), self._scorer(), schema)
        return scored.withColumn(
            "rejected", (F.col("score") < min_score) | (F.col("score") == 0)
        )

    def _scorer(self) -> partial[Columns]:
        # Averaging commutes with the linear layer, so tasks need only one logit per bucket and label.
        return partial(
            _score_block,
            languages=self.languages,
            bucket_logits=np.ascontiguousarray((self.embeddings @ self.weights).T),
            sharpness=self.sharpness,
            half_trust=self.half_trust,
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on `text` and `lang` from a sample of `docs`, holding out 20% for calibration.

    Rows with no `doc_id`, no `lang` or no letters are ignored, and duplicate rows count once.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_docs(docs, labels, config.sample_size)
    with_letters = sample.filter(F.col("text").rlike(_LETTER_PATTERN))
    rows = sorted(
        map_blocks(
            with_letters, _build_subword_bags, "doc_id long, label string, bag binary"
        ).collect()
    )
    languages = tuple(sorted({row.label for row in rows}))
    bags = [np.frombuffer(row.bag, _BAG_DTYPE) for row in rows]
    targets = np.array([languages.index(row.label) for row in rows], np.int64)

    is_holdout = np.zeros(len(rows), bool)
    for target in range(len(languages)):
        class_idx = np.flatnonzero(targets == target)
        is_holdout[class_idx[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    embeddings, weights = _fit_sgd(
        [bags[i] for i in train_idx], targets[train_idx], config
    )

    subword_counts = np.array([bags[i]["count"].sum() for i in holdout_idx])
    logit_sums = [
        bags[i]["count"] @ embeddings[bags[i]["bucket"]] @ weights for i in holdout_idx
    ]
    calibration = (
        _calibrate(np.array(logit_sums), subword_counts, targets[holdout_idx])
        if len(holdout_idx)
        else (1.0, 0.0)
    )
    return LanguageModel(languages, embeddings, weights, *calibration)


def _fit_sgd(
    bags: list[np.ndarray], targets: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with stochastic gradient descent, one document per update."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((_NUM_BUCKETS, config.dimensions), np.float32)
    shape = (config.dimensions, len(np.unique(targets)))
    weights = rng.normal(0, config.dimensions**-0.5, shape).astype(np.float32)
    if not bags:
        return embeddings, weights
    epochs = max(config.epochs, -(-config.least_steps // len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example in enumerate(order):
        rate = config.learning_rate * (1 - step / len(order))
        buckets = bags[example]["bucket"].astype(np.intp)
        counts = bags[example]["count"]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean_vector = freqs @ vectors
        error = _softmax(mean_vector @ weights)
        error[targets[example]] -= 1
        # Scale the update so the mean embedding moves a full step regardless of the subword count.
        embeddings[buckets] = vectors - np.outer(
            freqs * (rate / (freqs @ freqs)), weights @ error
        )
        weights -= np.outer(
            mean_vector * (rate / (1 + mean_vector @ mean_vector)), error
        )
    return embeddings, weights


def _calibrate(
    logit_sums: np.ndarray, subword_counts: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Grid-search `sharpness` and `half_trust` to maximise the likelihood of the held-out labels.

    Uses Platt's label smoothing so that an error-free sample doesn't make the model overconfident.
    """
    smoothing = 1 / (len(targets) + 2)
    soft_targets = (
        np.eye(logit_sums.shape[1])[targets] * (1 - smoothing)
        + smoothing / logit_sums.shape[1]
    )

    def loss(params: tuple[float, float]) -> float:
        return -(
            soft_targets
            * np.log(
                _calibrated_probabilities(logit_sums, subword_counts, *params) + 1e-300
            )
        ).sum()

    pseudocounts = (0.0, 3.0, 10.0, 30.0, 100.0, 300.0)
    return min(
        ((float(s), c) for s in np.geomspace(0.1, 30, 60) for c in pseudocounts),
        key=loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _calibrated_probabilities(
    logit_sums: np.ndarray,
    subword_counts: np.ndarray,
    sharpness: float,
    half_trust: float,
) -> np.ndarray:
    return _softmax(
        logit_sums.astype(float)
        * (sharpness / np.maximum(subword_counts + half_trust, 1))[:, None]
    )


def _hash_subwords(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets of each space-padded word, and per-word offsets into them.

    Every byte except the trailing space starts one subword of each length, truncated at the end of
    the padded word. Words without letters have no subwords.
    """
    space, empty = (pa.scalar(text, vocab.type) for text in (" ", ""))
    letters = pc.replace_substring_regex(vocab, r"[^\p{L}\p{M}]+", "")
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(space, letters, space, empty)
    )
    sizes = np.diff(offsets)
    counts = np.where(sizes > 2, sizes - 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    remaining_bytes = np.repeat(offsets[1:], counts) - starts
    masks = np.array(
        [(1 << 8 * size) - 1 for size in range(max(_SUBWORD_BYTES) + 1)], np.uint64
    )
    longest = (
        sliding_uint64(data)[starts]
        & masks[np.minimum(remaining_bytes, len(masks) - 1)]
    )
    buckets = [
        mix64(longest & masks[size]).astype(np.uint16) for size in _SUBWORD_BYTES
    ]
    return np.stack(buckets, axis=1).ravel(), lengths_to_offsets(
        counts * len(_SUBWORD_BYTES)
    )


def _build_subword_bags(block: pa.RecordBatch) -> Columns:
    words = Words(pc.utf8_lower(block["text"]))
    vocab, codes = words.encoded()
    buckets, offsets = _hash_subwords(vocab)
    sizes, bags = np.diff(offsets), []
    for doc_codes in np.split(codes, words.offsets[1:-1]):
        bucket_counts = np.unique(
            buckets[concat_ranges(offsets[doc_codes], sizes[doc_codes])],
            return_counts=True,
        )
        bags.append(np.rec.fromarrays(bucket_counts, _BAG_DTYPE).tobytes())
    return {"doc_id": block["doc_id"], "label": block["label"], "bag": bags}


def _score_block(
    block: pa.RecordBatch,
    languages: tuple[str, ...],
    bucket_logits: np.ndarray,
    sharpness: float,
    half_trust: float,
) -> Columns:
    predictions = np.full(len(block), UNDETERMINED, object)
    scores = np.zeros(len(block))
    if languages:
        words = Words(pc.utf8_lower(block["text"]))
        vocab, codes = words.encoded()
        buckets, offsets = _hash_subwords(vocab)
        word_logits = (
            segment_sums(logits.take(buckets), offsets) for logits in bucket_logits
        )
        logit_sums = np.stack(
            [segment_sums(logits[codes], words.offsets) for logits in word_logits],
            axis=1,
        )
        subword_counts = segment_sums(np.diff(offsets)[codes], words.offsets)
        has_letters = pc.match_substring_regex(block["text"], _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        probabilities = _calibrated_probabilities(
            logit_sums, subword_counts, sharpness, half_trust
        )[has_letters]
        predictions[has_letters] = np.array(languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_letters] = probabilities.max(axis=1)
    return {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}
