"""Test the language and quality classifiers on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    generate_edge_case_rows,
    collect_by_id,
    documents,
    random_text,
)
from tillflow.llm.boosting import BoostingConfig, fit_boosted_trees
from tillflow.llm.language import fit_language_model
from tillflow.llm.quality import fit_quality_model, text_statistics

# Synthetic languages whose alphabets differ by only a few letters.
ALPHABETS = {"aa": "aeinrstlhw", "bb": "aeinrstlüz", "cc": "aeinrstléq"}


@pytest.fixture(scope="module")
def spoken():
    rng = random.Random(0)
    languages = rng.choices(list(ALPHABETS), [5, 2, 1], k=400)
    texts = [
        random_text(rng, rng.randint(15, 80), ALPHABETS[lang]) for lang in languages
    ]
    return list(zip(range(400), texts, languages))


@pytest.fixture(scope="module")
def language_model(spark, spoken):
    invalid_rows = [
        (None, "abc", "dd"),
        (900, None, "dd"),
        (901, "12", "dd"),
        (902, "abc", None),
    ]
    return fit_language_model(
        documents(spark, spoken[:300] + spoken[:5] + invalid_rows, ", lang string")
    )


def test_identifies_language_of_held_out_documents(spark, spoken, language_model):
    assert language_model.languages == tuple(ALPHABETS)
    result = collect_by_id(
        language_model.identify(documents(spark, [row[:2] for row in spoken[300:]]))
    )
    assert all(result[doc_id].lang_pred == lang for doc_id, _, lang in spoken[300:])
    assert not any(row.rejected for row in result.values())


def test_rejects_texts_without_known_letters(spark, language_model):
    texts = [None, "", " 12 ?! 😀", "日本語"]
    result = collect_by_id(language_model.identify(documents(spark, enumerate(texts))))
    assert [result[doc_id][1:] for doc_id in range(3)] == [("und", 0.0, True)] * 3
    assert result[3].lang_pred in ALPHABETS and result[3].rejected


def test_language_model_uses_full_text_and_scores_every_row(spark, language_model):
    rng = random.Random(1)
    mixed_text = f"{random_text(rng, 2_000, ALPHABETS['aa'])} {random_text(rng, 40_000, ALPHABETS['bb'])}"
    rows = [*generate_edge_case_rows(), (5000, mixed_text)]
    result = language_model.identify(documents(spark, rows)).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert [row.lang_pred for row in result if row.doc_id == 5000] == ["bb"]


def test_language_model_with_empty_training_set(spark):
    empty_df = documents(spark, [], ", lang string")
    model = fit_language_model(empty_df)
    assert model.identify(empty_df).collect() == []
    assert model.identify(documents(spark, [(1, "text")])).collect() == [
        (1, "und", 0.0, True)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_corrupted_documents_score_low(spark):
    rng = random.Random(0)
    # Simulate low-quality documents by deliberately corrupting the text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:40]}\n" * 20,
    ]
    clean_mask = [doc_id % 3 > 0 for doc_id in range(400)]
    texts = [random_text(rng, rng.randint(20, 200)) for _ in clean_mask]
    texts = [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, clean_mask)
    ]
    rows = [*enumerate(texts, 2000), *generate_edge_case_rows()]
    labels = [(2000 + i, int(is_clean)) for i, is_clean in enumerate(clean_mask[:300])]
    edge_case_labels = [(None, 1), (2399, None), (99_999, 0), labels[0]]

    docs = documents(spark, rows)
    scored_rows = (
        fit_quality_model(docs, make_labels_df(spark, labels + edge_case_labels))
        .score(docs)
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = dict(scored_rows)
    assert [scores[2000 + i] >= 0.5 for i in range(300, 400)] == clean_mask[300:]


def test_quality_model_with_empty_training_set(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, None)])).collect() == [(1, 0.5)]


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["", "Go GO!\nGo GO!\nwell 42.", ""]))
    expected = {
        "bytes": 22,
        "words": 6,
        "lines": 3,
        "digit_share": 2 / 22,
        "shouted_word_share": 2 / 6,
        "distinct_word_share": 4 / 6,
        "top_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert stats["words"][0] == stats["word_length"][2] == 0


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert ((model.chances(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [sum(traverse(row, tree) for tree in range(30)) for row in features[:20]]
    )
    assert model.chances(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-model.base - margins))
    )
