"""Record deduplication and version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_messages(
    rows: DataFrame, *columns: Column | str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Select `seq` and `columns`, dropping duplicate deliveries of a message.

    If the next step needs sorted rows, pass its sort columns as `sorted_by` to share a single sort.
    """
    selected = rows.select("seq", *columns)
    if sorted_by:
        return latest(selected, list(dict.fromkeys([*sorted_by, *selected.columns])))
    return selected.distinct()


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the first `n` rows of each key in `order`, numbered from 1 in `rank_col`.

    A filter on a small rank is planned as a partial group limit before the shuffle, so each map
    task emits at most `n` rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def latest(
    rows: DataFrame, key: Sequence[str], version: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the row with the highest `version` for each key."""
    return get_top_n_per_key(
        rows, key, [F.desc(name) for name in version], 1, "_place"
    ).drop("_place")


def earliest(
    rows: DataFrame, key: Sequence[str], version: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the row with the lowest `version` for each key."""
    return get_top_n_per_key(
        rows, key, [F.asc(name) for name in version], 1, "_place"
    ).drop("_place")
