"""Deduplicate word sequences across documents using seed-and-extend matching.

A window can only be a duplicate if its n-grams are, so each window is first represented by one
short n-gram, its seed. Only seeds that also occur in another document are extended to twice their
length. This repeats until no candidates remain or the full window length is reached. Most text is
pruned in the first pass, where adjacent windows share a seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillflow.llm import sharing
from tillflow.llm.blocks import (
    Columns,
    Words,
    find_equal_runs,
    map_blocks,
    merge_spans,
    concat_ranges,
    segment_sums,
)
from tillflow.llm.corpus import select_deduplicated_texts, stage

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, seed: int = 4
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and full windows are compared by 128-bit hash. `seed` is the initial
    n-gram length; it affects performance but not the result.

    Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by one space.

    A null text has no words, and no words are removed from a text shorter than the window.
    Duplicates within a document are kept. Rows with a null `doc_id` are dropped, duplicate ids keep
    the maximum text, and other columns are ignored. Empty input returns an empty result.
    """
    if min(window, seed) < 1:
        raise ValueError("window and seed must be positive")
    texts = select_deduplicated_texts(docs)
    seed = min(seed, window)
    candidates = None
    for length in _doubling_lengths(seed, window):
        candidate_texts = texts.join(candidates.rows, "doc_id") if candidates else texts
        key_fn = partial(
            _key_candidate_windows, window=window, seed=seed, length=length
        )
        keyed_runs = sharing.map_to_runs(candidate_texts, key_fn, "check long")
        if length < window:
            matched_runs = sharing.filter_shared_runs(keyed_runs)
        else:
            matched_runs = sharing.flag_later_duplicates(keyed_runs, "check").filter(
                "later"
            )
        prev_candidates = candidates
        candidates = stage(sharing.group_runs_by_document(matched_runs))
        if prev_candidates:
            prev_candidates.release()
        if not candidates.stats["count"]:
            break
    texts_with_runs = texts.join(candidates.rows, "doc_id", "left")
    return map_blocks(
        texts_with_runs, partial(_remove_covered_words, window=window), _RESULT_SCHEMA
    )


def _doubling_lengths(seed: int, window: int) -> Iterator[int]:
    while seed < window:
        yield seed
        seed *= 2
    yield window


def _word_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the two 64-bit halves of each word's 128-bit hash."""
    vocabulary, codes = words.encoded()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, vocabulary.cast(pa.binary()).to_numpy(False))
    )
    halves = np.frombuffer(digests, "<u8")
    return halves[0::2][codes], halves[1::2][codes]


def _sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = word_hashes[starts]
    for offset in range(1, length):
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes += word_hashes[offset:][starts]
    return hashes


def _extended_seeds(
    word_hashes: np.ndarray,
    window_starts: np.ndarray,
    window: int,
    seed: int,
    length: int,
) -> np.ndarray:
    """Return the start index of each window's seed after extending it to `length` words.

    The seed is the n-gram with the minimum hash, so identical windows select the same one. It is
    extended right up to the window boundary, then left.
    """
    if length == window or not len(window_starts):
        return window_starts
    ngram_hashes = _sequence_hashes(
        word_hashes, np.arange(len(word_hashes) - seed + 1), seed
    )
    seed_offsets = sliding_window_view(ngram_hashes, window - seed + 1)[
        window_starts
    ].argmin(axis=1)
    return window_starts + np.minimum(seed_offsets, window - length)


def _key_candidate_windows(
    block: pa.RecordBatch, window: int, seed: int, length: int
) -> Columns:
    """Key each remaining candidate window by the hash of its seed, extended to `length` words."""
    words = Words(block["text"])
    if "runs" in block.column_names:
        rows, starts, counts = sharing.unpack_runs(block)
    else:
        rows = np.arange(len(block))
        starts = 0
        counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[rows] + starts, counts)
    rows = np.repeat(rows, counts)

    low, high = _word_hashes(words)
    seed_starts = _extended_seeds(low, window_starts, window, seed, length)
    keys = _sequence_hashes(low, seed_starts, length)
    run_starts, counts = find_equal_runs(
        keys, rows, window_starts - np.arange(len(window_starts))
    )
    window_starts = window_starts[run_starts]
    rows = rows[run_starts]
    # Below the full length a collision only retains an extra candidate, so 64 bits are enough.
    check_hashes = (
        _sequence_hashes(high, window_starts, window)
        if length == window
        else np.zeros_like(window_starts)
    )
    doc_ids = block["doc_id"].to_numpy()[rows]
    runs = sharing.build_keyed_runs(
        keys[run_starts], doc_ids, window_starts - words.offsets[rows], counts
    )
    return {**runs, "check": check_hashes.view(np.int64)}


def _remove_covered_words(block: pa.RecordBatch, window: int) -> Columns:
    words = Words(block["text"])
    rows, starts, counts = sharing.unpack_runs(block)
    starts = words.offsets[rows] + starts
    starts, ends = merge_spans(starts, starts + counts + window - 1)
    keep_mask = np.ones(len(words.all), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": segment_sums(~keep_mask, words.offsets),
        "text": words.joined(keep_mask),
    }
