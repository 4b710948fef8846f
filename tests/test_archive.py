"""Test event archive compaction: stored rows, file layout and shuffle volume."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.shuffles import count_shuffled_rows
from tests.tables import at, epoch_ms, collect_sorted, write_tables
from tillflow.plans.backfills import EVENT_ARCHIVE, event_archive_compaction
from tillflow.session import settings
from tillflow.sources.inputs import read_input
from tillflow.sources.table import Table

DAY_SECONDS = 86_400
EIGHT_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def event(seq, seconds, **fields):
    return {"seq": seq, "arrived_at": at(seconds), "ts": epoch_ms(seconds), **fields}


def test_events_are_shuffled_once_into_few_balanced_files(spark, tmp_path):
    events = [
        event(seq, 0 if seq % 4 else seq % 3 * DAY_SECONDS) for seq in range(4000)
    ]
    data_dir = write_tables(tmp_path, event_logs=events)
    with settings(spark, EIGHT_PARTITION_CONF):
        shuffled_rows = count_shuffled_rows(
            lambda: event_archive_compaction(spark, data_dir, data_dir), "mid"
        )
    assert shuffled_rows == 4000
    files = Table(spark, data_dir, EVENT_ARCHIVE).read().inputFiles()
    seqs_per_file = [pq.read_table(file)["seq"].to_pylist() for file in files]
    assert len(seqs_per_file) < 8 + 3 and max(map(len, seqs_per_file)) < 1.5 * 4000 / 8
    assert all(seqs == sorted(seqs) for seqs in seqs_per_file)


def test_duplicates_are_reduced_before_shuffle(spark, tmp_path):
    events = [event(seq, 0) for seq in range(100)] + [event(7, 0)] * 3000
    data_dir = write_tables(tmp_path, event_logs=events)
    assert (
        count_shuffled_rows(lambda: event_archive_compaction(spark, data_dir), "mid")
        == 2 * 100
    )
    daily_stats_df = event_archive_compaction(spark, data_dir)
    assert collect_sorted(daily_stats_df, "events", "repeats_removed") == [(100, 3000)]


def test_late_resent_and_blank_events_are_stored_unchanged(spark, tmp_path):
    late_event = event(1, 5, mid="a", arrived_at=at(DAY_SECONDS))
    events = [
        late_event,
        late_event,
        late_event | {"seq": 2},
        event(3, DAY_SECONDS),
        event(4, DAY_SECONDS + 1, mid=""),
        {"seq": 5},
    ]
    data_dir = write_tables(tmp_path, event_logs=events)
    daily_stats_df = event_archive_compaction(spark, data_dir, data_dir).drop("dt")
    assert collect_sorted(daily_stats_df) == [
        (2, 0, 0, epoch_ms(DAY_SECONDS), epoch_ms(DAY_SECONDS + 1)),
        (2, 1, 2, epoch_ms(5), epoch_ms(5)),
    ]
    expected_df = (
        read_input(spark, data_dir, "event_logs").dropna(subset="ts").distinct()
    )
    assert collect_sorted(
        Table(spark, data_dir, EVENT_ARCHIVE).read().drop("dt")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "odd", [event(1, DAY_SECONDS), event(None, 0)], ids=["on two days", "null"]
)
def test_conflicting_or_null_seq_fails_validation(spark, tmp_path, odd):
    events = [event(seq, seq // 5 * DAY_SECONDS) for seq in range(10)]
    data_dir = write_tables(tmp_path, event_logs=[*events, odd])
    with pytest.raises(RuntimeError, match="differs"):
        event_archive_compaction(spark, data_dir, data_dir)
    assert not Table(spark, data_dir, EVENT_ARCHIVE).days()
