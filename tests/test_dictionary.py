"""Test dictionary-based indexing of Chinese titles and new word discovery."""

from __future__ import annotations

import random
from datetime import date
from math import log
from pathlib import Path

import pytest

from tests.shuffles import count_shuffled_rows
from tests.tables import make_df, collect_sorted, write_tables
from tillflow.operators import segmenting
from tillflow.operators.segmenting import (
    WordCriteria,
    filter_titles_containing_any,
    segment_titles,
)
from tillflow.plans.dictionary import (
    update_title_index,
    build_title_index,
    search_word_discovery,
)

DAY = date(2024, 2, 15)
TITLE_SCHEMA = "dt date, order_detail_id string, title string"


def test_index_update_matches_rebuild_and_is_idempotent(spark, tmp_path):
    titles = {"1": "智能台灯Pro2，台灯", "2": "台灯 Ｘ𠀀", "3": None}
    rows = [(date(2024, 2, 15), *item) for item in titles.items()]
    titles_df = make_df(spark, "dt date, order_detail_id string, title string", rows)
    old_words_df = make_df(
        spark, "word string", [("智能",), ("台灯",), (None,), ("Pro",)]
    )
    new_words_df = old_words_df.union(
        make_df(spark, "word string", [("智能台",), ("台灯",)])
    )

    index = build_title_index(titles_df, old_words_df, str(tmp_path))
    changes_df = update_title_index(titles_df, new_words_df, str(tmp_path))
    assert collect_sorted(changes_df, "term", "removed") == [
        ("智能", True),
        ("智能台", False),
        ("灯", False),
    ]
    assert collect_sorted(index.read(), "order_detail_id", "term") == [
        ("1", "pro2"),
        ("1", "台灯"),
        ("1", "智能台"),
        ("1", "灯"),
        ("2", "台灯"),
        ("2", "Ｘ𠀀"),
    ]
    assert update_title_index(titles_df, new_words_df, str(tmp_path)).isEmpty()


def make_words_df(spark, *words):
    return make_df(spark, "word string", [(word,) for word in words])


def test_segmentation_uses_forward_maximum_matching(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("甲乙丙丁", k=rng.randint(2, 5))) for _ in range(25)}
    titles = {
        "".join(rng.choices("甲乙丙丁戊", k=rng.randint(1, 30))) for _ in range(200)
    }
    expected = set()
    for title in titles:
        remaining = title
        while remaining:
            term = max(
                (word for word in words if remaining.startswith(word)),
                key=len,
                default=remaining[0],
            )
            expected.add((title, term))
            remaining = remaining[len(term) :]
    titles_df = make_df(
        spark, "id string, title string", [(title, title) for title in titles]
    )
    assert collect_sorted(
        segment_titles(titles_df, make_words_df(spark, *words))
    ) == sorted(expected)


def test_deduplicates_terms_for_null_and_duplicate_ids_and_skips_blank_titles(spark):
    rows = [("1", "台灯 A a"), ("1", "台灯罩 a"), (None, "灯"), (None, "灯,B")]
    rows += [("2", None), ("3", ""), ("4", " ，")]
    titles_df = make_df(spark, "id string, title string", rows * 2)
    assert collect_sorted(segment_titles(titles_df, make_words_df(spark, "台灯"))) == [
        (None, "b"),
        (None, "灯"),
        ("1", "a"),
        ("1", "台灯"),
        ("1", "罩"),
    ]
    assert collect_sorted(
        segment_titles(titles_df.filter("id = '1'"), make_words_df(spark)), "term"
    ) == [("a",), ("台",), ("灯",), ("罩",)]


@pytest.mark.parametrize("most_listed", [1, 2], ids=["joined", "listed"])
def test_title_filter_keeps_matching_rows_including_duplicates(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(segmenting, "MOST_LISTED_KEYS", most_listed)
    matched_rows = [(None, "智能"), ("1", "小台灯 智能台灯"), ("1", "小台灯 智能台灯")]
    unmatched_rows = [("1", "台 灯"), (None, "灯"), ("2", None), ("3", "")]
    titles_df = make_df(spark, "id string, title string", matched_rows + unmatched_rows)
    assert (
        collect_sorted(
            filter_titles_containing_any(
                titles_df, make_words_df(spark, "智能", "台灯", "水壶")
            )
        )
        == matched_rows
    )
    assert filter_titles_containing_any(
        titles_df, make_words_df(spark, "水壶")
    ).isEmpty()


def test_index_build_shuffles_each_entry_about_once(spark, tmp_path):
    titles = [
        "".join(chr(0x4E00 + line_id + pos) for pos in range(40))
        for line_id in range(50)
    ]
    titles_df = make_df(
        spark,
        TITLE_SCHEMA,
        [(DAY, str(line_id), title) for line_id, title in enumerate(titles)],
    )
    words_df = make_words_df(spark, "台灯")
    shuffled_rows = count_shuffled_rows(
        lambda: build_title_index(titles_df, words_df, str(tmp_path))
    )
    assert 50 * 40 <= shuffled_rows < 1.25 * 50 * 40


def test_title_filter_avoids_shuffling_titles_for_small_word_list(spark):
    titles_df = make_df(
        spark,
        TITLE_SCHEMA,
        [(DAY, str(line_id), f"智能台灯 {line_id}") for line_id in range(1000)],
    )
    words_df = make_words_df(spark, "台灯")
    assert (
        count_shuffled_rows(
            lambda: filter_titles_containing_any(titles_df, words_df).collect()
        )
        < 50
    )


def test_proposes_ngram_with_high_cohesion_and_branching_entropy(spark, tmp_path):
    titles = ["护眼", "护眼", "大护眼灯", "小护眼灯", "新护眼仪"]
    data_dir = write_tables(
        tmp_path, line_titles=[{"title": t} for t in titles], search_words=[]
    )
    criteria = WordCriteria(min_count=2, min_cohesion=1, min_freedom=1)
    (candidate,) = search_word_discovery(spark, data_dir, data_dir, criteria).collect()
    # The word starts at 4 of 14 positions. Its right neighbours are end of title, 灯 (twice) and 仪.
    assert candidate == (
        "护眼",
        4,
        pytest.approx(log(14 / 4)),
        pytest.approx(1.5 * log(2)),
    )
    (output_file,) = Path(data_dir).glob("proposed_words/*/*.txt")
    assert output_file.read_text(encoding="utf-8") == "护眼\n"
