"""Test that the CLI exposes every job and forwards its options."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from pathlib import Path

from tests.tables import at, write_feed_file, message, collect_sorted, write_tables
from tillflow.catalog import BATCH_JOBS, REPLAYS, STREAM_JOBS
from tillflow.cli import build_parser, main
from tillflow.operators.alerts import CouponRule
from tillflow.options import build_kwargs
from tillflow.sources.table import Table
from tillflow.sources.warehouse import USERS


def parse_job_arguments(spark, command_line):
    options = build_parser().parse_args(command_line.split())
    return build_kwargs(options.function, options, spark)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert {*BATCH_JOBS, *REPLAYS, *STREAM_JOBS} <= set(re.findall(r"`(\w+)`", readme))


def test_options_are_parsed_into_typed_arguments(spark):
    path_args = "--source s --output o --checkpoint c"
    alert_kwargs = parse_job_arguments(
        spark, f"stream coupon_alerts {path_args} --min-accounts 4"
    )
    assert (alert_kwargs["rule"], alert_kwargs["config"].trigger_seconds) == (
        CouponRule(min_accounts=4),
        5,
    )
    assert (
        parse_job_arguments(spark, f"stream daily_active {path_args}")[
            "config"
        ].trigger_seconds
        == 3
    )

    backtest_kwargs = parse_job_arguments(
        spark, "batch alert_threshold_backtest --data-dir d --windows 30 60"
    )
    assert backtest_kwargs["windows"] == [30, 60]
    increment_kwargs = parse_job_arguments(
        spark, "batch daily_active_increment --data-dir d --loaded-until 2024-01-02"
    )
    assert increment_kwargs["loaded_until"] == datetime(2024, 1, 2, tzinfo=timezone.utc)


def test_bootstrap_stream_and_compact_table(spark, config, tmp_path, capsys):
    existing_users = [
        {"seq": 9, "arrived_at": at(0), "id": user_id, "user_level": "1"}
        for user_id in "ab"
    ]
    history_arg = f"--user-history={write_tables(tmp_path, user_info=existing_users)}/user_info.parquet"
    write_feed_file(config.source, [message(1, 0, "user_info", id="b", user_level="2")])
    path_args = [
        f"--{name}={getattr(config, name)}"
        for name in ("source", "output", "checkpoint")
    ]
    assert main(["stream", "user_store", *path_args, history_arg, "--once"]) == 0

    assert main(["compact", "--warehouse", config.output, "--table", "users"]) == 0
    users_df = Table(spark, config.output, USERS).published()
    assert collect_sorted(users_df, "id", "user_level") == [("a", "1"), ("b", "2")]
    obsolete_dirs = capsys.readouterr().out.split()
    assert len(obsolete_dirs) == 2 and all(
        Path(directory).is_dir() for directory in obsolete_dirs
    )
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in users_df.inputFiles()
    )


def test_replay_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_info=[{"seq": 1, "arrived_at": at(0)}] * 2)
    output_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "replay",
                "order_document_upsert",
                "--data-dir",
                data_dir,
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path), "seq", "id") == [(1, None)]
