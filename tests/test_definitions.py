"""Test that every job with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql_definition
from tests.tables import write_feed_file
from tillflow.catalog import BATCH_JOBS, REPLAYS
from tillflow.definitions import list_definition_names
from tillflow.streaming import runtime

JOBS = BATCH_JOBS | REPLAYS
BATCH_JOBS_WITH_SQL = [name for name in list_definition_names() if name in BATCH_JOBS]
REPLAYS_WITH_SQL = [name for name in list_definition_names() if name in REPLAYS]


def test_every_definition_belongs_to_a_job():
    assert set(list_definition_names()) <= set(JOBS)


@pytest.mark.parametrize("name", list_definition_names())
def test_job_matches_sql_on_sample_tables(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert (
        assert_matches_sql_definition(JOBS[name](spark, data_dir), name, data_dir) > 0
    )


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_SQL)
def test_batch_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert (
        assert_matches_sql_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)
        > 0
    )


def _delete_last_commits(checkpoint: str) -> None:
    """Delete each query's last commit to simulate a crash between a batch's write and commit."""
    for commits_dir in Path(checkpoint).glob("*/commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


@pytest.fixture
def in_pieces(config, monkeypatch):
    """Replay feeds in three chunks, separated by a restart and then a simulated crash."""

    def run_in_chunks(spark, replay_config, start_stream):
        feed = pq.read_table(replay_config.source).sort_by("seq")
        live_config = replace(replay_config, source=config.source)
        boundaries = [
            0,
            feed.num_rows * 3 // 10,
            feed.num_rows * 5 // 10,
            feed.num_rows,
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            write_feed_file(live_config.source, feed[start:stop])
            if stop == feed.num_rows:
                _delete_last_commits(live_config.checkpoint)
                runtime.signal_end_of_input(spark, live_config)
            start_stream(spark, live_config).wait()

    monkeypatch.setattr(runtime, "run_to_end", run_in_chunks)


@pytest.mark.parametrize("name", REPLAYS_WITH_SQL)
def test_stream_matches_sql_on_edge_cases_across_restarts(
    spark, awkward_dir, in_pieces, name
):
    assert (
        assert_matches_sql_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["coupon_alert_job", "daily_active_job", "live_device_visits", "sale_detail_job"],
)
def test_stream_matches_sql_with_cluster_state_store(
    spark, awkward_dir, in_pieces, monkeypatch, name
):
    monkeypatch.setattr(runtime, "runs_locally", lambda _: False)
    assert (
        assert_matches_sql_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)
        > 0
    )
