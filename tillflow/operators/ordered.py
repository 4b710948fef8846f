"""Skew-resistant window functions that avoid processing all rows of a key in one task.

Each key's rows are split into consecutive range buckets. One window runs within each bucket, a
second runs over one summary row per bucket, and the two results are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.times import interval_index

_VALUES_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class WindowMeasure:
    """A two-stage window calculation over the ordered rows of a key.

    Attributes:
        value: The input expression, evaluated for each row.
        summary: Aggregates a bucket's values, given the values and their sort keys.
        along: The window function, applied to rows and again to the bucket summaries.
        combine: Merges the within-bucket result with the cross-bucket result.
    """

    value: Column
    summary: Callable[[Column, Column], Column]
    along: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null `value` in the preceding rows."""
    return WindowMeasure(
        value,
        summary=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        along=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's `value`, which must be non-null."""
    return WindowMeasure(
        value,
        summary=F.min_by,
        along=lambda v, window: F.lead(v).over(window),
        combine=F.coalesce,
    )


def preceding_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum of `value` over the preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        summary=lambda v, _: F.sum(v),
        along=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        combine=lambda within_bucket, across_buckets: within_bucket + across_buckets,
    )


def partition_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum of `value` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        summary=lambda v, _: F.sum(v),
        along=lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        combine=lambda _, across_buckets: across_buckets,
    )


def with_window_measures(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    stretch: int,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by `key` and ordered by `order`.

    The first column of `order` must be numeric. It is split into buckets of width `stretch`.
    """
    sort_key = F.struct(*order)
    bucketed = rows.withColumn("_stretch", interval_index(order[0], stretch))
    bucket_window = Window.partitionBy(*key, "_stretch").orderBy(*order)
    summary_window = Window.partitionBy(*key).orderBy("_stretch")

    summaries = bucketed.groupBy(*key, "_stretch").agg(
        *(
            m.summary(m.value, sort_key).alias(f"_{name}")
            for name, m in measures.items()
        )
    )
    cross_bucket_results = summaries.withColumns(
        {
            f"_{name}": m.along(F.col(f"_{name}"), summary_window)
            for name, m in measures.items()
        }
    )
    return (
        bucketed.withColumns(
            {name: m.along(m.value, bucket_window) for name, m in measures.items()}
        )
        .join(cross_bucket_results, [*key, "_stretch"], "left")
        .withColumns(
            {
                name: m.combine(F.col(name), F.col(f"_{name}"))
                for name, m in measures.items()
            }
        )
        .select(*rows.columns, *measures)
    )


def compute_exact_quantiles(
    rows: DataFrame, key: Sequence[str], value_col: str, num_parts: int
) -> DataFrame:
    """Compute the exact quantiles that divide each key's integers into `num_parts` equal parts.

    Returns one row per key with `size`, `least`, `greatest` and `cuts`. Cut point j is the value at
    rank ceil(j * size / num_parts), so `num_parts=2` gives the lower median.
    """
    count = F.col("_count")
    histogram = rows.groupBy(*key, value_col).agg(F.count("*").alias("_count"))
    measures = {"below": preceding_sum(count), "size": partition_sum(count)}
    cumulative = with_window_measures(
        histogram, key, [value_col], _VALUES_PER_BUCKET, **measures
    )
    scaled_rank = (F.col("below") + count) * num_parts
    quantiles = (
        F.min(F.when(scaled_rank >= F.col("size") * j, F.col(value_col)))
        for j in range(1, num_parts)
    )
    return cumulative.groupBy(*key).agg(
        F.max("size").alias("size"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        F.array(*quantiles).alias("cuts"),
    )
