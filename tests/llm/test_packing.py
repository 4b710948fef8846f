"""Test that packing preserves every token id and cutting-stock plans match known optima."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_texts_by_id,
    generate_edge_case_rows,
    collect_by_id,
    documents,
)
from tillflow.llm import blocks, tokenizing
from tillflow.llm.cutting_stock import plan_bins, solve_relaxation
from tillflow.llm.packing import pack, assemble_sequences
from tillflow.llm.queries import pack_documents


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    edge_case_texts = [
        "It's 12<|endoftext|>o'clock <|startoftext|> <|endoftext|> ΟΔΟΣ. İ e ́ é",
        "a\x1cb \x85   x　y 's ''s !'re Word. word, WORD.. ~ a~ <| endoftext|> <|endoftext",
    ]
    rows = generate_edge_case_rows() + list(enumerate(edge_case_texts, 2000))
    result = collect_by_id(
        tokenizing.tokenize(documents(spark, rows), tokenizer_path, 1, by_word)
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert {doc_id: unpack_token_ids(row.ids) for doc_id, row in result.items()} == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in to_texts_by_id(rows).items()
    }


@pytest.mark.parametrize(
    "copies, needs_cuts",
    [([32] * 200, False), ([40] * 200, True), ([66] * 600, True)],
    ids=["quarters", "under a third", "over half"],
)
def test_packs_every_token_once_with_low_padding(spark, copies, needs_cuts):
    rng = random.Random(0)
    lengths = [1, 127, 128, 129, 256, 1000, *copies, *rng.choices(range(1, 100), k=400)]
    input_tokens = {
        doc_id: rng.choices(range(2, 70_000), k=size)
        for doc_id, size in enumerate(lengths)
    }
    rows = [
        (doc_id, np.array(tokens, "<u4").tobytes())
        for doc_id, tokens in input_tokens.items()
    ]
    invalid_rows = [(None, b"\1\0\0\0"), (-1, b""), (-2, None)]
    chunks_df = pack(
        spark.createDataFrame(rows + invalid_rows, "doc_id long, ids binary"), 128, 64
    )
    chunks = chunks_df.collect()

    tokens_by_document = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_document[chunk.doc_id])
        assert (chunk.length, chunk.doc_tokens) == (
            len(chunk.ids) // 4,
            lengths[chunk.doc_id],
        )
        tokens_by_document[chunk.doc_id] += unpack_token_ids(chunk.ids)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(tokens_by_sequence[chunk.sequence_id])
        tokens_by_sequence[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert tokens_by_document == input_tokens
    assert sorted(tokens_by_sequence) == list(range(len(tokens_by_sequence)))
    assert max(map(len, tokens_by_sequence.values())) <= 128
    assert sum(lengths) / (128 * len(tokens_by_sequence)) > 0.98
    assert any(chunk.start % 128 for chunk in chunks) == needs_cuts

    for row in assemble_sequences(spark.createDataFrame(chunks), 128).collect():
        tokens = tokens_by_sequence[row.sequence_id]
        assert unpack_token_ids(row.ids) == tokens + [0] * (
            0 if len(tokens).bit_count() == 1 else 128 - len(tokens)
        )


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_textbook_instance_matches_known_optimum():
    # From Chvátal's "Linear Programming": the LP optimum is 452.25 rolls, the integer optimum 453.
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    _, pattern_counts = solve_relaxation(
        np.array(list(demand)), np.array(list(demand.values())), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25)
    assert sum(num_bins for _, num_bins in plan_bins(demand, 100)) == 453


@settings(deadline=None, max_examples=50)
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 10**11)))
def test_plan_satisfies_demand_exactly(demand):
    allocated = Counter()
    for pattern, num_bins in plan_bins(demand, 24):
        assert sum(size * count for size, count in pattern.items()) <= 24
        allocated.update({size: count * num_bins for size, count in pattern.items()})
    assert allocated == Counter(demand)
