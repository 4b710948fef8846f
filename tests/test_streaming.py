"""Tests for streaming jobs: quarantine, archiving, metrics, late data and state eviction.

Phone numbers and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql_definition, run_sql
from tests.tables import at, write_feed_file, make_df, message, epoch_ms, collect_sorted
from tillflow.catalog import STREAM_JOBS
from tillflow.cli import main
from tillflow.definitions import definition
from tillflow.plans.devices import new_devices_daily
from tillflow.plans.responses import get_response_text
from tillflow.plans.sales import map_response
from tillflow.plans.search import grid_response, search_indexed_sales
from tillflow.sources import feeds
from tillflow.sources.schemas import INPUT_SCHEMAS
from tillflow.sources.table import Table
from tillflow.sources.warehouse import (
    COUPON_ALERTS,
    DAILY_ACTIVE,
    SALES,
    build_quarantine_spec,
)
from tillflow.streaming import devices, events, ingest, orders, sales
from tillflow.streaming.batches import foreach_batch
from tillflow.streaming.end_to_end import all_jobs_live_dashboard, start_log_path
from tillflow.streaming.monitoring import progress_logged
from tillflow.streaming.runtime import signal_end_of_input, run_to_end, start_job

NOON = "2024-02-15 12:00:00"


def read_published_rows(spark, config, spec, *columns):
    return collect_sorted(Table(spark, config.output, spec).published(), *columns)


def claim(seq, seconds, uid, mid="m"):
    return message(seq, seconds, "event", mid=mid, uid=uid, evid="coupon")


def state_rows(job):
    return job.queries[0].lastProgress["stateOperators"][0]["numRowsTotal"]


def test_log_collector_archives_valid_logs_and_routes_malformed_to_rejected(
    spark, config
):
    requests = [
        {
            "seq": 1,
            "received_at": at(-1).isoformat(),
            "body": 'log={"type":"startup",\n"ts":1}',
        },
        {"seq": 2, "received_at": at(1).isoformat(), "body": "log={broken"},
    ]
    Path(config.source, "requests.json").write_text(
        "\n".join(map(json.dumps, requests))
    )
    ingest.start_log_collector(spark, replace(config, source_format="json")).wait()

    expected_payload = f'{{"type":"startup","ts":{epoch_ms(-1)}}}'
    published_df = ingest.read_published_messages(
        spark, f"{config.output}/{ingest.LOG_TOPICS}"
    )
    assert collect_sorted(published_df, "topic", "payload") == [
        ("rejected", "log={broken"),
        ("startup", expected_payload),
    ]
    (archive_file,) = Path(config.output, ingest.LOG_ARCHIVE).glob("dt=*/*.txt")
    assert (archive_file.parent.name, archive_file.read_text()) == (
        "dt=2024-02-14",
        expected_payload + "\n",
    )


def test_batch_reports_run_on_decoded_tables(spark, config):
    launches = [
        message(1, 0, "startup", mid="a", ts=epoch_ms(0)),
        message(2, 0, "startup", mid="b", ts="x"),
    ]
    write_feed_file(config.source, launches)
    ingest.start_topic_decoder(spark, config).wait()
    assert collect_sorted(new_devices_daily(spark, config.output)) == [
        (date(2024, 2, 15), 1, 1)
    ]


def test_daily_active_reports_batch_metrics_and_respects_time_zone(spark, config):
    reports = []
    batches = [
        [("a", 50), ("a", 60), (None, 0)],
        [("a", -3600), ("b", 70), ("a", 16 * 3600)],
    ]
    for batch_id, batch in enumerate(batches):
        launches = [
            message(10 * batch_id + n, 90_000, "startup", mid=mid, ts=epoch_ms(seconds))
            for n, (mid, seconds) in enumerate(batch)
        ]
        write_feed_file(config.source, launches)
        devices.start_daily_active(
            spark, config, "Asia/Shanghai", reports.append
        ).wait()

    assert [(r["launches"], r["unseen"], r["earlier"]) for r in reports] == [
        (2, 1, 0),
        (3, 2, 1),
    ]
    assert read_published_rows(
        spark, config, DAILY_ACTIVE, "log_date", "mid", "log_hour"
    ) == [
        (date(2024, 2, 15), "a", "07"),
        (date(2024, 2, 15), "b", "08"),
        (date(2024, 2, 16), "a", "00"),
    ]
    assert read_published_rows(
        spark, config, build_quarantine_spec("daily_active"), "seq", "reason"
    ) == [(2, "missing_mid")]


def test_daily_active_accepts_old_launches_after_current_and_future_ones(spark, config):
    reports = []
    now = int(datetime.now().timestamp() * 1000)
    batches = [
        [now, now + 86_400_000, 9_999_999_999_999],
        [now],
        [now - 86_400_000, epoch_ms(0)],
    ]
    for batch_id, timestamps in enumerate(batches):
        indexed_timestamps = enumerate(timestamps, 10 * batch_id)
        launches = [
            message(seq, 0, "startup", mid="m", ts=ts) for seq, ts in indexed_timestamps
        ]
        write_feed_file(config.source, launches)
        devices.start_daily_active(spark, config, report=reports.append).wait()
    assert [report["unseen"] for report in reports] == [3, 0, 2]
    assert len(read_published_rows(spark, config, DAILY_ACTIVE)) == 5


def test_quarantined_orders_have_reason_and_masked_phone_number(spark, config):
    truncated = {
        "seq": 1,
        "arrived_at": at(0),
        "topic": "new_order",
        "payload": '{"consignee_tel":"0001234',
    }
    missing_id = message(2, 0, "new_order", consignee_tel=10001234567)
    write_feed_file(
        config.source, [truncated, missing_id, message(3, 0, "new_order", id="1")]
    )
    orders.start_order_store(spark, config).wait()
    assert read_published_rows(
        spark, config, build_quarantine_spec("orders"), "seq", "reason", "payload"
    ) == [
        (1, "malformed", '{"consignee_tel":"0001*********'),
        (2, "missing_id", '{"consignee_tel": 1000*********}'),
        (3, "bad_create_time", '{"id": "1"}'),
    ]


def test_corrected_order_is_removed_from_original_day(spark, config):
    for seq, time in enumerate([NOON, "2024-02-16 01:00:00"]):
        version = message(
            seq, seq, "new_order", id=1, create_time=time, total_amount=2.5
        )
        write_feed_file(config.source, [version])
        orders.start_hourly_orders(spark, config).wait()
    assert read_published_rows(spark, config, orders.HOURLY_ORDERS) == [
        (date(2024, 2, 16), "01", 1, 2.5)
    ]


def test_crash_between_totals_and_orders_upserts_does_not_double_count(
    spark, config, monkeypatch
):
    def make_order(seq, order_id, time):
        return message(
            seq, seq, "new_order", id=order_id, create_time=time, total_amount=2.5
        )

    def upsert_totals_only(table, df, original_upsert=Table.upsert):
        assert table.spec == orders.HOURLY_ORDERS
        return original_upsert(table, df)

    write_feed_file(config.source, [make_order(1, 1, "2024-02-15 11:00:00")])
    orders.start_hourly_orders(spark, config).wait()
    write_feed_file(config.source, [make_order(2, 1, NOON), make_order(3, 2, NOON)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_totals_only)
        orders.start_hourly_orders(spark, config).wait()
    orders.start_hourly_orders(spark, config).wait()
    assert read_published_rows(spark, config, orders.HOURLY_ORDERS) == [
        (date(2024, 2, 15), "12", 2, 5.0)
    ]


def test_coupon_alert_is_emitted_within_its_minute_and_expired_events_are_evicted(
    spark, config
):
    write_feed_file(
        config.source, [*(claim(n, n, n) for n in range(3)), claim(3, 16, 0, "other")]
    )
    job = events.start_coupon_alerts(spark, replace(config, trigger_seconds=0.1))
    with job.stopped_on_error():
        job.catch_up()
        assert read_published_rows(spark, config, COUPON_ALERTS, "ts", "uids") == [
            (epoch_ms(5), ["0", "1", "2"])
        ]
        for seq in (4, 5):
            write_feed_file(config.source, [claim(seq, 1000, 0, "other")])
            job.catch_up()
    job.stop()
    assert read_published_rows(spark, config, COUPON_ALERTS, "ts") == [
        (epoch_ms(s),) for s in (55, 115, 175, 235, 295, 300)
    ]
    buffered_df = spark.read.parquet(f"{config.checkpoint}/coupon_alerts_held/*")
    assert collect_sorted(buffered_df, "seq") == [(4,), (5,)]


def test_late_coupon_claim_is_quarantined(spark, config):
    for seq, seconds in enumerate([1000, 0]):
        write_feed_file(
            config.source, [claim(seq, seconds, "u"), message(10 + seq, 1000, "event")]
        )
        events.start_coupon_alerts(spark, config).wait()
    quarantine = build_quarantine_spec("coupon_alerts")
    late_row, *missing_mid_rows = read_published_rows(
        spark, config, quarantine, "seq", "reason", "payload"
    )
    assert (*late_row[:2], json.loads(late_row[2])["uid"]) == (1, "late", "u")
    assert missing_mid_rows == [(10, "missing_mid", "{}"), (11, "missing_mid", "{}")]


@pytest.mark.parametrize(
    "name",
    """coupon_alerts coupon_conversion device_visits sale_pairs sale_store trending_items
    unmatched_messages""".split(),
)
def test_batch_limit_does_not_advance_watermark_past_unread_files(spark, config, name):
    for seq, seconds in enumerate([90_000, 90_001, 0]):
        write_feed_file(config.source, [message(seq, seconds, "other")])
    STREAM_JOBS[name](spark, replace(config, batch_limit=1)).wait()
    (source_log,) = Path(config.checkpoint).glob("*/sources/0/[0-9]*")
    assert source_log.read_text().count(".parquet") == 3


def test_corrected_sale_updates_search_index_and_province_totals(spark, config):
    provinces_df = make_df(
        spark, INPUT_SCHEMAS["provinces"], [("1", "North"), ("2", "South")]
    )
    sku_df = make_df(spark, INPUT_SCHEMAS["sku_info"], [])
    versions = [
        (NOON, "1", "Red lamp"),
        ("2024-02-16 01:00:00", "2", "blue\u00a0green LAMP"),
    ]
    for seq, (time, province, title) in enumerate(versions):
        order = message(
            seq, seq, "new_order", id="o", create_time=time, province_id=province
        )
        line = {"id": "l", "order_id": "o", "sku_name": title, "sku_num": 3}
        write_feed_file(
            config.source, [order, message(10 + seq, seq, "order_detail", **line)]
        )
        sales.start_sale_store(spark, config, term_index=True, province_map=True).wait()

    regions = json.loads(
        get_response_text(map_response(spark, config.output, provinces_df))
    )
    assert regions == [{"name": "North", "value": 0}, {"name": "South", "value": 3}]
    assert search_indexed_sales(spark, config.output, "red").isEmpty()
    assert search_indexed_sales(
        spark, config.output, "lamp", date(2024, 2, 15)
    ).isEmpty()
    response = grid_response(spark, config.output, sku_df, "lamp Blue\u00a0green")
    total, (row,) = json.loads(get_response_text(response)).values()
    assert (total, row["dt"], row["sku_num"]) == (1, "2024-02-16", 3)


def test_log_pipeline_rolls_over_at_local_midnight(spark, config):
    body = 'log={"type":"startup","mid":"m"}'
    requests = [
        {"seq": n, "received_at": at(16 * 3600 - 1 + n), "body": body} for n in range(3)
    ]
    write_feed_file(config.source, requests, "log_requests")
    start_log_path(spark, config, "Asia/Shanghai").wait()
    assert read_published_rows(spark, config, DAILY_ACTIVE, "log_date", "log_hour") == [
        (date(2024, 2, 15), "23"),
        (date(2024, 2, 16), "00"),
    ]


def test_order_lines_join_within_one_hour_inclusive_and_state_is_evicted(spark, config):
    def make_line(seq, seconds):
        return message(seq, seconds, "order_detail", id=seq, order_id="o")

    write_feed_file(config.source, [make_line(1, -3600.001), make_line(2, -3600)])
    sales.start_sale_pairs(spark, config).wait()
    order = message(3, 0, "new_order", id="o", create_time=NOON)
    later_messages = [
        make_line(6, 20_000),
        message(7, 20_000, "new_order", id="p", create_time=NOON),
    ]
    write_feed_file(
        config.source,
        [order, make_line(4, 3600), make_line(5, 3600.001), *later_messages],
    )
    job = sales.start_sale_pairs(spark, config)
    job.wait()
    assert collect_sorted(sales.read_sale_pairs(spark, config.output), "line_seq") == [
        (2,),
        (4,),
    ]
    assert state_rows(job) == 1 + sales.StreamJoinConfig().spread


def test_user_update_with_same_timestamp_as_order_is_applied_in_next_batch(
    spark, config
):
    batches = [
        [
            message(1, 0, "user_info", id="u", user_level="1"),
            message(2, 5, "order_detail", id="l", order_id="o"),
            message(3, 9, "new_order", id="o", user_id="u", create_time=NOON),
        ],
        [
            message(4, 9, "user_info", id="u", user_level="2"),
            message(5, 10, "user_info", id="u"),
        ],
    ]
    for batch, level in zip(batches, "12"):
        write_feed_file(config.source, batch)
        sales.start_sale_store(spark, config).wait()
        assert read_published_rows(
            spark, config, SALES, "order_detail_id", "user_level"
        ) == [("l", level)]


def test_run_to_end_with_batch_limit_loses_no_events(spark, config):
    for seq, seconds in enumerate([0, 1800, 3600.001]):
        write_feed_file(config.source, [message(seq, seconds, "event", mid="m")])
    path_args = [
        f"--{name}={getattr(config, name)}"
        for name in ("source", "output", "checkpoint")
    ]
    assert (
        main(["stream", "device_visits", *path_args, "--batch-limit=1", "--to-end"])
        == 0
    )
    assert collect_sorted(devices.read_visits(spark, config.output), "events") == [
        (1,),
        (2,),
    ]


def test_message_behind_watermark_is_logged_and_quarantined(spark, config, caplog):
    with progress_logged(spark):
        for seq, seconds in enumerate([90_000, 90_001, 0]):
            write_feed_file(config.source, [message(seq, seconds, "event", mid="m")])
            devices.start_device_visits(spark, config).wait()
    (warning,) = [record for record in caplog.records if record.levelname == "WARNING"]
    assert "dropped 1 rows" in warning.getMessage()
    late_rows = read_published_rows(
        spark, config, build_quarantine_spec("visits"), "seq", "reason", "payload"
    )
    assert late_rows == [(2, "late", '{"mid": "m"}')]


def test_sale_pairs_console_sink_replaces_file_output(spark, config, capsys):
    order = message(1, 0, "new_order", id="o", create_time=NOON)
    write_feed_file(
        config.source, [order, message(2, 1, "order_detail", id="l", order_id="o")]
    )
    sales.start_sale_pairs(spark, config, console=True).wait()
    _, printed_row = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert [cell.strip() for cell in printed_row.split("|")[1:5]] == [
        "2",
        "1",
        "l",
        "o",
    ]
    assert not Path(config.output, sales.SALE_PAIRS).exists()


def test_console_job_quarantines_late_and_invalid_order_lines(spark, config):
    for seq, seconds in enumerate([90_000, 90_001]):
        order = message(seq, seconds, "new_order", id=seq, create_time=NOON)
        line = message(10 + seq, seconds, "order_detail", id=seq, order_id=seq)
        write_feed_file(config.source, [order, line])
        sales.start_sale_pairs(spark, config, console=True).wait()
    late_line = message(20, 0, "order_detail", id="l", order_id=0)
    write_feed_file(config.source, [late_line, message(21, 90_002, "order_detail")])
    sales.start_sale_pairs(spark, config, console=True).wait()
    assert read_published_rows(
        spark, config, build_quarantine_spec(sales.SALE_CONSOLE), "seq", "reason"
    ) == [(20, "late"), (21, "missing_id")]


def test_live_restart_after_end_of_input_raises(spark, config):
    signal_end_of_input(spark, config)
    with pytest.raises(ValueError, match="ended"):
        devices.start_device_visits(spark, replace(config, trigger_seconds=5))


def test_query_failure_stops_other_queries(spark, config):
    write_feed_file(config.source, [message(1, 0, "event")])
    messages_df = config.topics(spark)
    job = start_job(
        spark,
        replace(config, trigger_seconds=0.1),
        healthy=foreach_batch(messages_df, lambda *_: None),
        failing=foreach_batch(messages_df, lambda *_: 1 / 0),
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active


def test_starting_job_preserves_session_config(spark, config):
    original_conf = spark.conf.getAll
    run_to_end(spark, config, devices.start_device_visits)
    assert spark.conf.getAll == original_conf


def test_kafka_round_trip_preserves_sequence_and_arrival_time(spark):
    kafka = feeds.KafkaSettings(["sasl.jaas.config=a=b"], ["event=app.events"])
    assert kafka.options("kafka://h:1") == {
        "kafka.bootstrap.servers": "h:1",
        "kafka.sasl.jaas.config": "a=b",
    }
    messages_df = make_df(
        spark, INPUT_SCHEMAS["topic_messages"], [(7, 2, at(0), '{"a":"中"}', "event")]
    )
    sent_df = feeds.to_kafka(messages_df, kafka)
    assert sent_df.first().topic == "app.events"

    broker_metadata = {
        "timestamp": F.lit(at(9999)),
        "partition": F.lit(3),
        "offset": F.expr("1L"),
    }
    binary_columns = {name: F.col(name).cast("binary") for name in ("key", "value")}
    records_df = sent_df.withColumns(broker_metadata | binary_columns)
    external_df = records_df.drop("key", "headers")
    internal_row, external_row = feeds.from_kafka(
        records_df.unionByName(external_df, True), kafka
    ).collect()
    assert internal_row == messages_df.first()
    assert (external_row.seq, external_row.row_no) == (2**16 + 3, 0)
    assert (external_row.arrived_at - internal_row.arrived_at).total_seconds() == 9999


def test_concurrent_jobs_match_sql_definitions(spark, samples):
    data_dir, snapshots = str(samples / "sf0.01"), []
    metrics_df = all_jobs_live_dashboard(spark, data_dir, snapshots.append)
    assert not spark.streams.active

    assert_matches_sql_definition(
        metrics_df.drop("devices", "alerts"), "changes_to_daily_sales", data_dir
    )
    hourly_sql = definition("requests_to_hourly_active")
    daily_active = run_sql(
        f"SELECT dt, sum(devices)::INT FROM ({hourly_sql}) GROUP BY dt ORDER BY dt",
        data_dir,
    )
    expected = [tuple(row.values()) for row in daily_active.to_pylist()]
    assert collect_sorted(metrics_df, "dt", "devices") == expected
    published_sql = f"""SELECT seq, received_at AS arrived_at, topic, payload
        FROM ({definition("log_collect_job")}) JOIN log_requests USING (seq)"""
    alerts = run_sql(
        f"""WITH topic_messages AS ({published_sql})
        SELECT epoch_ms(ts)::DATE, count(*) FROM ({definition("coupon_alert_job")}) GROUP BY 1""",
        data_dir,
    )
    assert alerts.num_rows and collect_sorted(
        metrics_df.filter("alerts > 0"), "dt", "alerts"
    ) == sorted(tuple(row.values()) for row in alerts.to_pylist())
    assert (
        snapshots[-1]["day"],
        json.loads(snapshots[-1]["totals"])[0]["value"],
    ) == expected[-1]
