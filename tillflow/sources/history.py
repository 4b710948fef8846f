"""Backfill tables that streaming jobs also write to, preserving the streamed (live) rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import collect_distinct_days
from tillflow.operators.joins import join_lookup
from tillflow.operators.series import union_by_name
from tillflow.session import warehouse_dir
from tillflow.sources.scratch import Staged
from tillflow.sources.table import REMOVED, DraftLayer, Table, TableSpec


def backfill(
    rows: DataFrame,
    spec: TableSpec,
    warehouse: str | None,
    covered: Column | None = None,
) -> Table:
    """Overwrite the historical data in the target day partitions with `rows`, one per key.

    The target partitions are those matching `covered`, or by default those present in `rows`. Live
    rows and other partitions are preserved, and a key stays unique even if it changes partition.

    `rows` are computed and written once, and only their keys are compared with existing data. Live
    rows in the target partitions go into an overlay layer, so `spec.version` must start with `live`
    unless `spec.first_wins` is set. Other partitions are rewritten only if a key moves out of them.
    """
    table = _open_table(rows, spec, warehouse)
    if not table.days():
        table.replace(mark_as_history(rows))
        return table

    history = table.draft(mark_as_history(rows))
    days = set(history.days)
    if covered is None:
        covered = F.col(spec.day).cast("string").isin(history.days)
    else:
        days.update(
            table.versions()
            .filter(covered)
            .agg(collect_distinct_days(spec.day))
            .first()[0]
        )

    if spec.day in spec.key:
        # Keys can't change partition, and version order resolves conflicts within a partition.
        _publish_history(
            table, history, _filter_retained_rows(table.read(days), covered), days
        )
        return table

    keep_existing = F.col("_stays")
    stored_day = F.col("_stored_day")
    conflicts_df = _find_key_conflicts(table, table.read_draft(history), covered)
    with Staged(
        conflicts_df, vacated=collect_distinct_days(F.when(~keep_existing, stored_day))
    ) as conflicts:
        days.update(conflicts.stats["vacated"])
        retained_df = _filter_retained_rows(table.read(days), covered)
        if conflicts.stats["vacated"]:
            retained_df = join_lookup(
                retained_df,
                conflicts.rows.filter(~keep_existing),
                [*spec.key, "live"],
                "left_anti",
            )
        moved_df = conflicts.rows.filter(
            keep_existing & (stored_day != F.col(spec.day))
        )
        overlay_dfs = [
            retained_df.withColumn(REMOVED, F.lit(False)),
            moved_df.withColumn(REMOVED, F.lit(True)),
        ]
        _publish_history(table, history, union_by_name(overlay_dfs), days)
    return table


def add_history(rows: DataFrame, spec: TableSpec, warehouse: str | None) -> Table:
    """Upsert historical `rows`, one per key. Existing keys are never deleted."""
    table = _open_table(rows, spec, warehouse)
    (table.upsert if table.days() else table.replace)(mark_as_history(rows))
    return table


def mark_as_history(rows: DataFrame) -> DataFrame:
    """Flag rows as backfilled rather than read from a live topic."""
    return rows.withColumns({"live": F.lit(False), "backfilled": F.lit(True)})


def _open_table(rows: DataFrame, spec: TableSpec, warehouse: str | None) -> Table:
    return Table(rows.sparkSession, warehouse_dir(rows.sparkSession, warehouse), spec)


def _find_key_conflicts(
    table: Table, history_df: DataFrame, covered: Column
) -> DataFrame:
    """Return the keys in `history_df` that exist as live rows or outside the `covered` partitions.

    Each result includes the incoming day, the existing row's version and day (`_stored_day`), and
    whether the existing row takes precedence (`_stays`).
    """
    spec, is_live = table.spec, F.col("live")
    existing_df = union_by_name(
        [
            _filter_retained_rows(table.read(), covered),
            table.removals().filter(~is_live & ~covered),
        ]
    )
    existing_keys_df = existing_df.select(
        *dict.fromkeys([*spec.key, *spec.version, "live"]),
        F.col(spec.day).alias("_stored_day"),
    )
    version = F.struct(*spec.version)
    incoming_keys_df = history_df.select(*spec.key, spec.day, version.alias("_given"))
    keep_existing = version < F.col("_given") if spec.first_wins else is_live
    return (
        join_lookup(incoming_keys_df, existing_keys_df, spec.key, "inner")
        .withColumn("_stays", keep_existing)
        .drop("_given")
    )


def _filter_retained_rows(existing_df: DataFrame, covered: Column) -> DataFrame:
    """Return rows that are live or not `covered`. Separate filters let both be pushed down."""
    is_live = F.col("live")
    return union_by_name(
        [existing_df.filter(is_live), existing_df.filter(~is_live & ~covered)]
    )


def _publish_history(
    table: Table, history: DraftLayer, overlay_df: DataFrame, days: set[str]
) -> None:
    table.publish(
        [history, table.draft(overlay_df)], set(map(date.fromisoformat, days))
    )
