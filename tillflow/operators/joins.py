"""Joins that handle data skew, where one hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_US
from tillflow.operators.ordered import previous_value, with_window_measures
from tillflow.operators.series import union_by_name
from tillflow.session import MOST_LISTED_KEYS

_AS_OF_BUCKET_US = 60 * SECOND_US


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case for a table just grouped by the join key. Also joining on the
    key's hash forces that shuffle and provides a numeric sort key. Spark still broadcasts the
    lookup table if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        df.schema[name].dataType != lookup_df.schema[name].dataType
        for name in join_keys
    ):
        raise TypeError(f"the key {join_keys} must have the same type on both sides")
    left, right = (
        side.withColumn("_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    joined = left.join(right, ["_hash", *join_keys], how)
    return joined.select(*df.columns, *joined.columns[len(left.columns) :])


def repartition_for_fan_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out join.

    Otherwise AQE would size the tasks by the small input rather than the much larger join output.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def is_hot_key(spark: SparkSession, row_count: Column, total_count: Column) -> Column:
    """Check whether a key's `row_count` exceeds one shuffle partition's share of `total_count`."""
    return row_count * int(spark.conf.get("spark.sql.shuffle.partitions")) > total_count


def repartition_messages(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition messages by key so that deduplication and grouping run in the same task.

    A hot key is range-partitioned by `seq`. If a single message is itself hot, repartitioning is
    skipped so that its duplicates can be dropped map-side before the shuffle.
    """
    if not _has_hot_key(df, key):
        return df.repartition(*key)
    return df if _has_hot_key(df, ["seq"]) else df.repartitionByRange(*key, "seq")


def _has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    is_hot = is_hot_key(df.sparkSession, F.max("count"), F.sum("count"))
    return bool(df.groupBy(*key).count().agg(is_hot).first()[0])


def semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Keep the rows of a large `df` whose key occurs in `keys_df`, typically one micro-batch.

    With `hot_keys=False`, skew handling is skipped, which avoids shuffling an extra hash per row.
    """
    if hot_keys:
        return join_lookup(df, keys_df.select(*key).distinct(), key, "left_semi")
    # The rows compress so well that AQE would give each task too many to sort.
    distinct_keys = repartition_for_fan_out(keys_df.select(*key), *key).distinct()
    return df.join(distinct_keys, list(key), "left_semi").select(*df.columns)


def semi_join_by_id_range(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, for a key whose first column is a monotonically increasing id.

    The id range of `keys_df` is pushed down to the scan, which can then skip most older files.
    """
    min_id, max_id = keys_df.agg(F.min(key[0]), F.max(key[0])).first()
    return semi_join(df.filter(F.col(key[0]).between(min_id, max_id)), keys_df, key)


def semi_join_by_key_list(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join`, for a table whose files are sorted by `key`.

    A short key list is pushed down to the scan as an IN filter, so it reads one page per key.
    """
    key_values = [
        row[0]
        for row in keys_df.select(key).dropna().distinct().take(MOST_LISTED_KEYS + 1)
    ]
    if len(key_values) > MOST_LISTED_KEYS:
        return semi_join(df, keys_df, [key])
    return df.filter(F.col(key).isin(key_values))


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    row_time: Column | str,
    version_time: Column | str,
    tiebreakers: Sequence[str] = ("seq",),
    forward: bool = False,
) -> DataFrame:
    """Add `found` to each row: a struct of its key's latest version at or before `row_time`.

    Among versions with the same timestamp, the one with the highest `tiebreakers` is used. With
    `forward`, the match is the earliest version at or after `row_time`, with the lowest
    `tiebreakers`. `found` is null if no version matches.

    To avoid a range join, both inputs are first reduced to one timeline of distinct timestamps per
    key. The cost is linear, and each window partition covers at most one minute of a hot key.
    """
    direction, tiebreak_agg = (-1, F.min_by) if forward else (1, F.max_by)
    timestamped_rows = df.withColumn("_at", F.unix_micros(row_time) * direction)
    timestamped_versions = versions.select(
        on,
        (F.unix_micros(version_time) * direction).alias("_at"),
        F.struct(*tiebreakers).alias("_rank"),
        F.struct(*(name for name in versions.columns if name != on)).alias("_version"),
    )
    timeline = (
        union_by_name([timestamped_rows.select(on, "_at"), timestamped_versions])
        .dropna(subset=[on, "_at"])
        .groupBy(on, "_at")
        .agg(tiebreak_agg("_version", "_rank").alias("_version"))
    )
    with_previous = with_window_measures(
        timeline,
        [on],
        ["_at"],
        _AS_OF_BUCKET_US,
        before=previous_value(F.col("_version")),
    )
    effective_versions = with_previous.select(
        on, "_at", F.coalesce("_version", "before").alias("found")
    )
    return join_lookup(timestamped_rows, effective_versions, [on, "_at"]).drop("_at")
