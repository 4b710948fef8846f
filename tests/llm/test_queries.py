"""Test full-table reports on the sample corpus against SQL or Python reference implementations."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import collect_by_id
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_simhash import fingerprint
from tests.llm.test_suffix_dedup import brute_force_dedup
from tillflow.llm import definitions, queries
from tillflow.llm.corpus import SCHEMAS


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def ask(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(ask):
    return dict(ask("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"))


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.repeated_word_report, definitions.REPEATED_WORD_REPORT),
        (queries.exact_duplicate_report, definitions.EXACT_DUPLICATE_REPORT),
        (queries.contamination_report, definitions.CONTAMINATION_REPORT),
    ],
    ids=["words", "copies", "leaks"],
)
def test_report_matches_sql_definition(spark, data_dir, ask, report, sql):
    assert sorted(report(spark, data_dir).collect()) == sorted(ask(sql))


def test_repeated_byte_report_matches_brute_force(spark, data_dir, texts):
    assert collect_by_id(queries.repeated_byte_report(spark, data_dir)) == {
        doc_id: (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(texts, 50).values()
    }


def test_fingerprints_are_unsigned_hexadecimal(spark, data_dir, texts):
    result = dict(
        queries.near_duplicate_report(spark, data_dir)[
            "doc_id", "fingerprint"
        ].collect()
    )
    assert result == {
        doc_id: f"{fingerprint(text) % 2**64:016x}" for doc_id, text in texts.items()
    }


def test_detects_pii_without_flagging_plain_prose(spark, data_dir, texts):
    result = collect_by_id(queries.personal_data_report(spark, data_dir))
    for doc_id, text in texts.items():
        spans = reference_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert result[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert set(serialized_spans.split(",")) - {""} <= set(
            result[doc_id].spans.split(",")
        )
        assert any(map(str.isdigit, text)) or not result[doc_id].spans


def test_chunks_cover_all_tokens_with_low_padding(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks = queries.packing_report(spark, data_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens / (2048 * len({chunk.sequence_id for chunk in chunks})) > 0.99


def test_held_out_language_accuracy(spark, data_dir, ask):
    result = collect_by_id(queries.language_report(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in result.items()
    )
    labelled_rows = [
        (result[doc_id], lang)
        for doc_id, lang in ask("SELECT doc_id, lang FROM documents")
    ]
    assert (
        np.mean([row.lang_pred == lang for row, lang in labelled_rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in result.values()]) < 0.01


def test_held_out_quality_accuracy(spark, data_dir, ask):
    result = collect_by_id(queries.quality_report(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in result.items()
    )
    labelled_rows = [
        (result[doc_id], quality)
        for doc_id, quality in ask("SELECT doc_id, quality FROM labels")
    ]
    assert (
        np.mean(
            [row.predicted == quality for row, quality in labelled_rows if row.held_out]
        )
        > 0.97
    )
