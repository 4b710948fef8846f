"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.blocks import (
    Columns,
    Words,
    binary_column,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillflow.llm.corpus import select_deduplicated_texts

ID_BYTES = 4

_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 2_000_000
_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_TRAILING_PUNCTUATION = ".,;:!?)#$%&*"


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, by_word: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` as little-endian 32-bit integers, ending in `eos_token_id`.

    No other special tokens are added. The file is read once and broadcast to the executors.
    `by_word` requires a tokenizer that drops whitespace, treats a run of letters as one pre-token,
    and splits off trailing punctuation. Each worker then encodes a distinct word only once, which
    produces the same ids several times faster.

    A null text is treated as empty and yields only `eos_token_id`. Rows with a null `doc_id` are
    dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each worker process keeps one copy of a broadcast value, so tasks reuse the encoder in it.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_block(block: pa.RecordBatch) -> Columns:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _CachingEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        texts = block["text"]
        ids, lengths = (
            encoder.by_word(texts) if by_word else encoder.whole(texts.to_pylist())
        )
        ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_token_id)
        return {
            "doc_id": block["doc_id"],
            "ids": binary_column(ids_with_eos, lengths_to_offsets(lengths + 1)),
        }

    texts = select_deduplicated_texts(docs)
    return map_blocks(
        texts, encode_block, "doc_id long, ids binary", scale=2 if by_word else 1
    )


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words.

    The encoding methods return the concatenated token ids and the token count of each text.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings: dict[int, str] = {}
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, _ID_DTYPE)
        self._offsets = np.zeros(1, np.int64)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, bypassing the word cache."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten_token_ids([encoding.ids for encoding in encodings])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text word by word, caching stems and trailing punctuation separately."""
        words = Words(texts)
        vocabulary, codes = words.encoded()
        has_punctuation = pc.match_substring_regex(
            vocabulary, f"^{_LATIN_LETTER}+[{_TRAILING_PUNCTUATION}]+$"
        )
        stems = pc.if_else(
            has_punctuation,
            pc.ascii_rtrim(vocabulary, _TRAILING_PUNCTUATION),
            vocabulary,
        )
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_ltrim(vocabulary, "".join(_latin_letters())), ""
        )
        parts = (
            pa.concat_arrays([stems, punctuation])
            .cast(pa.large_string())
            .dictionary_encode()
        )
        cache_indices = self._remember(parts.dictionary)[parts.indices.to_numpy()]

        ids, lengths = _gather_token_ids(
            self._ids, self._offsets, cache_indices.reshape(2, -1).T.ravel()
        )
        ids, lengths = _gather_token_ids(ids, lengths_to_offsets(lengths)[::2], codes)
        return ids, segment_sums(lengths, words.offsets)

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding misses. Evict the newest entries when full."""
        if len(self._words) > _REMEMBERED_WORDS:
            num_retained = _REMEMBERED_WORDS // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_latin = np.asarray(
            pc.match_substring_regex(vocabulary.take(misses), f"^{_LATIN_LETTER}+$")
        )
        for indices, encode in (
            (misses[is_latin], self._latin_words),
            (misses[~is_latin], self.whole),
        ):
            words = vocabulary.take(indices)
            ids, lengths = encode(words.to_numpy(zero_copy_only=False).tolist())
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _latin_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of Latin letters by calling the tokenizer's model directly.

        Normalization and pre-tokenization usually dominate the cost, but for these words they
        reduce to a per-character mapping.
        """
        if not self._spellings:
            normalizer = self._tokenizer.normalizer
            pre_tokenizer = self._tokenizer.pre_tokenizer
            for letter in _latin_letters():
                normalized = normalizer.normalize_str(letter) if normalizer else letter
                self._spellings[ord(letter)] = pre_tokenizer.pre_tokenize_str(
                    normalized
                )[0][0]
        tokenize_word = self._tokenizer.model.tokenize
        normalized_words = (word.translate(self._spellings) for word in words)
        return _flatten_token_ids(
            [token.id for token in tokenize_word(word)] for word in normalized_words
        )


def _latin_letters() -> list[str]:
    return re.findall(_LATIN_LETTER, "".join(map(chr, range(256))))


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return np.array(ids, _ID_DTYPE), np.array(lengths, np.int64)


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths
