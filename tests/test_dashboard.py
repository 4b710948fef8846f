"""Test the dashboard's JSON responses and the backfills that populate its tables."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.tables import at, make_df, epoch_ms, collect_sorted, write_tables
from tillflow.cli import main
from tillflow.operators.search import with_bm25_score
from tillflow.plans import backfills
from tillflow.plans.search import sale_search_relevance
from tillflow.sources.table import Table


def make_launch(seq, seconds, mid):
    return {"seq": seq, "arrived_at": at(seconds), "mid": mid, "ts": epoch_ms(seconds)}


def order(seq, order_id, create_time, amount="1"):
    # The phone number is synthetic test data.
    defaults = {"arrived_at": at(0), "user_id": "u", "consignee_tel": "00012345678"}
    return {
        "seq": seq,
        "id": order_id,
        "create_time": create_time,
        "total_amount": amount,
        **defaults,
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("dashboard")
    data_dir = write_tables(
        warehouse_dir / "data",
        startup_logs=[
            make_launch(1, -1, "b"),
            make_launch(2, 1, "b"),
            make_launch(3, 33000, "a"),
            make_launch(4, 61200, "a"),
        ],
        order_info=[
            order(1, "1", "2024-02-15 09:05:00", "12.50"),
            order(2, "2", "2024-02-15 09:59:00", "7.75"),
            order(3, "3", "2024-02-15 10:00:00", "unreadable"),
        ],
        order_detail=[
            {"seq": n, "id": f"{n:02d}", "order_id": "1", "sku_name": title}
            for n, title in enumerate(["Red LAMP"] * 25 + [None] * 5)
        ],
        user_info=[{"seq": 1, "id": "u", "gender": "F", "birthday": "2004-02-20"}],
    )
    for job in (
        "daily_active_backfill",
        "order_store_backfill",
        "sale_detail_backfill",
    ):
        assert (
            main(["batch", job, "--data-dir", data_dir, "--output", str(warehouse_dir)])
            == 0
        )
    return str(warehouse_dir)


@pytest.fixture
def ask(warehouse, capsys):
    def run_query(request, day, *options):
        exit_code = main(
            ["ask", request, "--warehouse", warehouse, "--day", day, *options]
        )
        return None if exit_code else json.loads(capsys.readouterr().out)

    return run_query


def test_totals(ask):
    assert ask("total", "2024-02-15") == [
        {"id": "dau", "name": "新增日活", "value": 2},
        {"id": "order_amount", "name": "交易额", "value": 20.25},
    ]
    assert [tile["value"] for tile in ask("total", "2024-03-01")] == [0, None]


def test_hourly_metrics(ask):
    devices = {"today": {"00": 1, "09": 1}, "yesterday": {"23": 1}}
    assert ask("hours", "2024-02-15", "--metric", "dau") == devices
    amounts = {"today": {}, "yesterday": {"09": 20.25, "10": None}}
    assert ask("hours", "2024-02-16", "--metric", "order_amount") == amounts
    assert ask("hours", "2024-02-15", "--metric", "other") is None


def test_search_counts_all_hits_and_paginates(ask):
    response = ask("search", "2024-02-15", "--keyword", " amp\tRED ", "--offset", "20")
    assert response["total"] == 25
    assert [row["order_detail_id"] for row in response["detail"]] == [
        "20",
        "21",
        "22",
        "23",
        "24",
    ]
    assert (
        response["detail"][0].items()
        >= {"hit_no": 21, "user_age": 20, "sku_price": None}.items()
    )
    assert [
        {o["name"]: o["value"] for o in stat["options"]} for stat in response["stat"]
    ] == [
        {"<20": 0, "20-29": 25, ">=30": 0, "unknown": 0},
        {"M": 0, "F": 25, "unknown": 0},
    ]


def test_search_with_no_keyword_or_no_hits(ask):
    assert ask("search", "2024-02-15")["total"] == 30
    empty_response = ask("search", "2024-02-16")
    assert (empty_response["total"], empty_response["detail"]) == (0, [])
    assert empty_response["stat"][0]["options"][0] == {
        "name": "<20",
        "value": 0,
        "share": None,
    }


def test_relevance_boosts_phrases_and_matches_unsegmented_text(spark):
    titles = [
        "智能台灯Pro",
        "台灯 智能 能台 pro",
        "智能手机",
        "projector",
        "手表",
        "",
        None,
    ]
    sales_df = make_df(spark, "sku_name string", [(title,) for title in titles])
    ranked_df = with_bm25_score(sales_df, "PRO智能台灯", ["智能台灯", "c++"]).orderBy(
        "score", ascending=False
    )
    assert [row.sku_name for row in ranked_df.collect()] == titles[:3]


def test_top_sample_hit_contains_query_terms(spark, samples):
    hits = (
        sale_search_relevance(spark, str(samples / "sf0.01"), size=20)
        .orderBy("hit_no")
        .collect()
    )
    assert [hit.hit_no for hit in hits] == list(range(1, 21))
    assert [hit.score for hit in hits] == sorted(
        (hit.score for hit in hits), reverse=True
    )
    assert "desk lamp" in hits[0].sku_name.lower()


def test_every_match_is_ranked(spark, tmp_path):
    titles = ["desk lamp"] * 150 + ["lamp"] * 150 + ["chair"] * 10
    order_lines = [
        {"seq": n, "id": str(n), "order_id": "1", "sku_name": t}
        for n, t in enumerate(titles)
    ]
    orders = [order(1, "1", "2024-02-15 09:05:00")]
    data_dir = write_tables(tmp_path, order_info=orders, order_detail=order_lines)
    hits_df = sale_search_relevance(spark, data_dir)
    assert collect_sorted(hits_df, "hit_no", "sku_name") == list(
        enumerate(titles[:300], 1)
    )


def test_partial_backfill_preserves_other_partitions(spark, tmp_path):
    day_seconds = 86400
    old_dir = write_tables(
        tmp_path / "old",
        startup_logs=[make_launch(n, n * day_seconds, "old") for n in range(3)],
    )
    new_dir = write_tables(
        tmp_path / "new",
        startup_logs=[make_launch(n, n * day_seconds, "new") for n in range(2)],
    )
    backfills.daily_active_backfill(spark, old_dir, str(tmp_path))
    result_df = backfills.daily_active_backfill(
        spark, new_dir, str(tmp_path), first_day=date(2024, 2, 16)
    )
    assert collect_sorted(result_df, "log_date", "mid") == [
        (date(2024, 2, 15), "old"),
        (date(2024, 2, 16), "new"),
    ]


def test_incremental_load_is_idempotent(spark, tmp_path):
    launches = [
        make_launch(1, 0, "a"),
        make_launch(2, 50_000, "a"),
        make_launch(3, 50_000, "b"),
    ]
    data_dir = write_tables(tmp_path, startup_logs=launches)
    assert collect_sorted(
        backfills.daily_active_increment(spark, data_dir, data_dir), "mid"
    ) == [("b",)]
    assert backfills.daily_active_increment(spark, data_dir, data_dir).isEmpty()


def test_rerun_deduplicates_order_across_partitions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    rows = [order(1, "1", "2024-02-15 23:00:00")]
    backfills.order_store_backfill(
        spark, write_tables(tmp_path / "a", order_info=rows), str(tmp_path)
    )
    rows += [
        order(2, "1", "2024-02-16 01:00:00"),
        order(3, "1", "soon"),
        order(4, None, "soon"),
    ]
    data_dir = write_tables(tmp_path / "b", order_info=rows)
    orders_df = backfills.order_store_backfill(spark, data_dir, str(tmp_path))
    assert collect_sorted(orders_df, "id", "create_date") == [("1", date(2024, 2, 16))]
    rejected_df = Table(spark, str(tmp_path), backfills.REJECTED_ORDERS).read()
    assert collect_sorted(rejected_df, "seq", "reason", "consignee_tel") == [
        (3, "bad_create_time", "0001*********"),
        (4, "missing_id", "0001*********"),
    ]


def test_archive_is_not_published_when_validation_fails(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, event_logs=[make_launch(1, 0, "a")] * 2)
    for _ in range(2):
        daily_stats_df = backfills.event_archive_compaction(spark, data_dir, data_dir)
        assert collect_sorted(daily_stats_df, "events", "repeats_removed") == [(1, 1)]

    monkeypatch.setattr(backfills, "latest", lambda events, _: events)
    with pytest.raises(RuntimeError, match="differs"):
        backfills.event_archive_compaction(spark, data_dir, data_dir)
    assert Table(spark, data_dir, backfills.EVENT_ARCHIVE).read().count() == 1
