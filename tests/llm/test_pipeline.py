"""Test corpus pipeline filtering, per stage and end to end."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, random_text
from tillflow.llm.corpus import stage

METADATA_COLUMNS = ", lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    alphabets = {"aa": "aeinrstlhw", "bb": "aeinrstlkz"}
    languages = ["aa", "bb"] * 15
    texts = dict(enumerate(random_text(rng, 60, alphabets[lang]) for lang in languages))
    long_text = random_text(rng, 5000, alphabets["aa"])
    item_text = random_text(rng, 30, alphabets["aa"])
    texts |= {
        40: None,
        41: "12345 !!!",
        42: texts[0].upper(),
        43: long_text,
        44: f"{long_text} aha",
    }
    texts[45] = f"{random_text(rng, 200, alphabets['aa'])} {item_text}"
    lang_by_id = dict(enumerate(languages))
    rows = [
        (doc_id, text, lang_by_id.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[1], (None, texts[2], "aa", "web", 1)]

    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows, METADATA_COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, item_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected, columns = set(docs.collect()), docs.columns
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [{None, 40, 41}, {0}, {44}, {45}]
    ):
        docs = stage(transform(spark, docs, folder)).rows
        actual = docs.collect()
        expected = {row for row in expected if row.doc_id not in dropped_ids}
        assert (docs.columns, set(actual), len(actual)) == (
            columns,
            expected,
            len(expected),
        )


def test_packs_only_documents_that_pass_all_filters(spark, folder):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids == {*range(1, 30), 42, 43}


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_empty_input(spark, folder, name, apply):
    assert apply(spark, documents(spark, [], METADATA_COLUMNS), folder).collect() == []
