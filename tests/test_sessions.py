"""Test sessionization: correctness on edge cases and skewed data, and shuffle volume."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql_definition
from tests.shuffles import count_shuffled_rows
from tests.tables import epoch_ms, collect_sorted, write_tables
from tillflow.plans.behaviour import device_sessions
from tillflow.session import settings


def event(seq, seconds, mid, uid=None, **fields):
    return {"seq": seq, "ts": epoch_ms(seconds), "mid": mid, "uid": uid, **fields}


def test_each_event_is_shuffled_once(spark, tmp_path):
    events = [
        event(seq, seq, f"device {seq % 10}", str(seq % 3)) for seq in range(3000)
    ]
    data_dir = write_tables(tmp_path, event_logs=events)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            3000
            <= count_shuffled_rows(lambda: device_sessions(spark, data_dir))
            < 1.1 * 3000
        )


def test_sessions_handle_nulls_ties_and_duplicates_across_time_buckets(spark, tmp_path):
    events = [
        event(2, 0, "a", "x", pgid="second", evid="coupon"),
        event(1, 0, "a"),
        event(3, 1800, "a", ""),
        event(4, 3600, "a", "x", pgid="last"),
        event(5, 5400.001, "a", pgid="alone"),
        event(6, 1799, "", "x", pgid="first"),
        event(7, 1801, "", "x"),
        # Distinct rows count as separate events, even if `seq` is shared or null.
        event(8, 0, "b", "x"),
        event(8, 1, "b", "y"),
        event(None, 2, "b"),
        event(9, 0, None, "x"),
        {"seq": 10, "mid": "a"},
    ]
    assert collect_sorted(
        device_sessions(spark, write_tables(tmp_path, event_logs=events * 2))
    ) == [
        ("", epoch_ms(1799), epoch_ms(1801), 2, 0, 1, "first", None),
        ("a", epoch_ms(0), epoch_ms(3600), 4, 1, 2, None, "last"),
        ("a", epoch_ms(5400.001), epoch_ms(5400.001), 1, 0, 0, "alone", "alone"),
        ("b", epoch_ms(0), epoch_ms(2), 3, 0, 2, None, None),
    ]


@pytest.mark.parametrize("copies", [1, 500], ids=["burst of events", "flood of copies"])
def test_sessions_match_sql_definition_with_skewed_time_bucket(spark, tmp_path, copies):
    events = [
        event(seq, seq % 7, "hot", str(seq % 9), pgid=str(seq)) for seq in range(200)
    ]
    events += [event(200 + n, n * 1000, f"device {n % 2}", "x") for n in range(20)]
    data_dir = write_tables(tmp_path, event_logs=events + events[:1] * copies)
    assert (
        assert_matches_sql_definition(
            device_sessions(spark, data_dir), "device_sessions", data_dir
        )
        == 21
    )
