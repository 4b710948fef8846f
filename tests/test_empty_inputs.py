"""Test that all jobs, including iterative, ML and stateful ones, complete on empty input."""

from __future__ import annotations

import pytest

from tillflow.catalog import BATCH_JOBS, REPLAYS

JOBS = BATCH_JOBS | REPLAYS
EMPTY_INPUT_ROW_COUNTS = {
    "alert_threshold_backtest": 12,
    "hourly_order_forecast": 168,
    "realtime_total": 2,
    "sale_search_report": 8,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
