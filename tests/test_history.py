"""Batch jobs that share a warehouse with the streaming jobs preserve the live rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.tables import (
    at,
    write_feed_file,
    make_df,
    message,
    epoch_ms,
    collect_sorted,
    write_tables,
)
from tillflow.catalog import BATCH_JOBS, STREAM_JOBS
from tillflow.sources.history import add_history, backfill
from tillflow.sources.table import Table, TableSpec
from tillflow.sources.warehouse import COUPON_ALERTS, DAILY_ACTIVE, ORDERS, SALES
from tillflow.streaming.runtime import JobConfig, run_to_end

DAY_SECONDS = 86_400
NOON = "2024-02-15 12:00:00"
NEXT_NOON = "2024-02-16 12:00:00"
TABLES_BY_JOB = {
    "daily_active_backfill": [DAILY_ACTIVE],
    "order_store_backfill": [ORDERS],
    "sale_detail_backfill": [SALES],
    "coupon_alert_backfill": [COUPON_ALERTS],
    "realtime_total": [DAILY_ACTIVE, ORDERS],
    "realtime_hour": [DAILY_ACTIVE, ORDERS],
    "sale_search_report": [SALES],
    "sale_search_all_days": [SALES],
}
THINGS_SPEC = TableSpec(
    "things",
    "id string, dt date, seq bigint",
    tracking="live boolean",
    day="dt",
    key=("id",),
    version=("live", "seq"),
    movable=True,
)
MONDAY, TUESDAY, WEDNESDAY = DAYS = [date(2024, 2, day) for day in (12, 13, 14)]


def things(spark, *rows):
    return make_df(spark, THINGS_SPEC.columns, list(rows))


def stream(table, *rows):
    table.upsert(things(table.spark, *rows).withColumn("live", F.lit(True)))


def collect_by_partition(table):
    return sorted(row for day in DAYS for row in collect_sorted(table.read([day])))


def with_arrival_metadata(rows: list[dict]) -> list[dict]:
    return [
        {"seq": 100 + seq, "arrived_at": at(0), **row} for seq, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write the historical input tables. The key `both` also appears on the live topics."""
    return write_tables(
        tmp_path_factory.mktemp("history"),
        startup_logs=with_arrival_metadata(
            [{"mid": mid, "ts": epoch_ms(5)} for mid in ("both", "old")]
        ),
        order_info=with_arrival_metadata(
            [{"id": key, "create_time": NOON} for key in ("both", "old")]
        ),
        order_detail=with_arrival_metadata(
            [{"id": key, "order_id": key} for key in ("both", "old")]
        ),
        event_logs=with_arrival_metadata(
            [
                {"mid": "old", "uid": uid, "evid": "coupon", "ts": epoch_ms(1)}
                for uid in "abc"
            ]
        ),
        user_info=[],
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    config = JobConfig(
        *(str(tmp_path_factory.mktemp(name)) for name in ("feed", "out", "state"))
    )
    records = [("event", {"mid": "new", "uid": uid, "evid": "coupon"}) for uid in "abc"]
    for key, seconds, create_time in [
        ("both", 5, NEXT_NOON),
        ("new", 9, NOON),
        ("next", DAY_SECONDS, NEXT_NOON),
    ]:
        records += [
            ("startup", {"mid": key, "ts": epoch_ms(seconds)}),
            ("new_order", {"id": key, "create_time": create_time}),
            ("order_detail", {"id": key, "order_id": key}),
        ]
    messages = [
        message(200 + n, 0, topic, **fields)
        for n, (topic, fields) in enumerate(records)
    ]
    write_feed_file(config.source, messages)
    for job in ("daily_active", "order_store", "sale_store", "coupon_alerts"):
        run_to_end(spark, config, STREAM_JOBS[job])
    return config.output


@pytest.mark.parametrize("job", TABLES_BY_JOB)
def test_batch_job_preserves_live_rows_without_duplicate_keys(
    spark, history, warehouse, job
):
    tables = [Table(spark, warehouse, spec) for spec in TABLES_BY_JOB[job]]
    live_snapshots = [collect_sorted(table.read().filter("live")) for table in tables]
    BATCH_JOBS[job](spark, history, output=warehouse)
    for table, before in zip(tables, live_snapshots):
        assert before and collect_sorted(table.read().filter("live")) == before
        keys = collect_sorted(table.read(), *table.spec.key)
        assert len(set(keys)) == len(keys) > len(before)


def test_backfill_preserves_partitions_missing_from_source(spark, history, tmp_path):
    BATCH_JOBS["daily_active_backfill"](spark, history, str(tmp_path))
    next_day_dir = write_tables(
        tmp_path,
        startup_logs=with_arrival_metadata(
            [{"mid": "later", "ts": epoch_ms(DAY_SECONDS)}]
        ),
    )
    result_df = BATCH_JOBS["daily_active_backfill"](spark, next_day_dir, str(tmp_path))
    assert collect_sorted(result_df.groupBy("log_date").count()) == [
        (date(2024, 2, 15), 2),
        (date(2024, 2, 16), 1),
    ]


def test_backfill_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = backfill(
        things(spark, ("a", MONDAY, 1), ("b", TUESDAY, 2)), THINGS_SPEC, str(tmp_path)
    )
    stream(table, ("c", WEDNESDAY, 1))
    files_before = set(table.read([TUESDAY, WEDNESDAY]).inputFiles())
    backfill(things(spark, ("d", MONDAY, 3)), THINGS_SPEC, str(tmp_path))
    assert collect_sorted(table.read(), "id") == [("b",), ("c",), ("d",)]
    assert set(table.read([TUESDAY, WEDNESDAY]).inputFiles()) == files_before


def test_backfill_resolves_key_conflicts_across_partitions(spark, tmp_path):
    first_batch = [
        ("moved", WEDNESDAY, 9),
        ("spared", WEDNESDAY, 8),
        ("dropped", MONDAY, 7),
    ]
    table = backfill(things(spark, *first_batch), THINGS_SPEC, str(tmp_path))
    live_rows = [("same", MONDAY, 1), ("near", TUESDAY, 1), ("far", WEDNESDAY, 1)]
    stream(table, *live_rows)
    second_batch = [(key, MONDAY, 5) for key in ("moved", "same", "near", "far")]
    history_rows = [("moved", MONDAY, 5), ("new", TUESDAY, 6), ("spared", WEDNESDAY, 8)]
    expected = sorted(
        [(*row, True) for row in live_rows] + [(*row, False) for row in history_rows]
    )
    for _ in range(2):
        backfill(
            things(spark, *second_batch, ("new", TUESDAY, 6)),
            THINGS_SPEC,
            str(tmp_path),
        )
        assert collect_by_partition(table) == expected
    table.compact()
    assert collect_sorted(table.read()) == expected


def test_backfill_discards_partition_moves_of_replaced_history(spark, tmp_path):
    loads = [
        (add_history, MONDAY, 1),
        (add_history, TUESDAY, 9),
        (backfill, TUESDAY, 2),
    ]
    for load, day, seq in [*loads, (add_history, WEDNESDAY, 3)]:
        table = load(things(spark, ("a", day, seq)), THINGS_SPEC, str(tmp_path))
        assert collect_by_partition(table) == [("a", day, seq, False)]
