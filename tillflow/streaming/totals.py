"""Incremental aggregation over a keyed table, using only the rows that each batch changes.

A batch applies its changes to the totals before upserting them into the table. This makes a replay
idempotent after a crash at any point: either the table already has the rows and there are no
changes, or the changes are the same and totals already updated by that batch are skipped.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import collect_distinct_days
from tillflow.functions.values import sum_or_zero
from tillflow.operators.joins import semi_join
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import latest
from tillflow.sources.scratch import Staged
from tillflow.sources.table import REMOVED, Table


def compute_signed_changes(table: Table, updates: DataFrame) -> Staged:
    """Compute the changes that upserting `updates` would make to `table`.

    New versions have `sign` 1 and retracted versions have -1. Only the id range of `updates` is
    read from the table. The result's `days` statistic lists the affected days.
    """
    key, version = table.spec.key, table.spec.version
    with Staged(
        latest(updates, key, version), least=F.min(key[0]), greatest=F.max(key[0])
    ) as incoming:
        id_range = incoming.stats["least"] or "", incoming.stats["greatest"] or ""
        existing = latest(
            semi_join(table.versions(ids=id_range), incoming.rows, key), key, version
        )
        combined = union_by_name(
            [
                incoming.rows.withColumn("sign", F.lit(1)),
                existing.withColumn("sign", F.lit(-1)),
            ]
        )
        latest_first = Window.partitionBy(*key).orderBy(*map(F.desc, version), "sign")
        changes = combined.withColumn(
            "winner", F.first("sign").over(latest_first)
        ).filter("winner = 1")
        return Staged(
            changes.drop("winner"), days=collect_distinct_days(table.spec.day)
        )


def apply_changes_to_totals(
    totals: Table,
    changes: DataFrame,
    days: list[str] | None,
    batch: str,
    **measures: Column,
) -> None:
    """Add the `measures` of signed `changes` to the stored totals, idempotently per `batch` name.

    The first measure must be a row count; a total is deleted when its count reaches zero. The table
    tracks the last `batch` applied to each total and is versioned by `written_ns`.
    """
    row_count = F.col(next(iter(measures)))
    signed_measures = (
        (value * F.col("sign")).alias(name) for name, value in measures.items()
    )
    deltas = changes.select(
        *totals.spec.key, *signed_measures, F.lit(True).alias("touched")
    )
    needs_update = F.bool_or("touched") & ~F.bool_or(F.col("batch").eqNullSafe(batch))
    updated = (
        union_by_name([deltas, totals.read(days)])
        .groupBy(*totals.spec.key)
        .agg(
            *(sum_or_zero(name).alias(name) for name in measures),
            needs_update.alias("due"),
        )
        # The count can only go negative when replaying a batch that already deleted the total.
        .filter(F.col("due") & (row_count >= 0))
    )
    tracking_columns = {
        "batch": F.lit(batch),
        "written_ns": F.lit(time.time_ns()),
        REMOVED: row_count == 0,
    }
    totals.upsert(updated.withColumns(tracking_columns))
