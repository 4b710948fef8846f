"""Find co-occurring item pairs without enumerating every pair in every group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import repartition_for_fan_out, join_lookup
from tillflow.sources.scratch import Staged

_ITEMS_PER_TILE = 500


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find the exact set of item pairs that co-occur in at least two groups.

    `memberships` holds distinct, non-null rows of `item` and `group`, and is read several times.
    Returns `item_a` < `item_b`, their common group count `shared`, and each item's group count,
    `groups_a` and `groups_b`.

    Uses prefix filtering. With groups ordered by size, two items that share two groups share one
    that is the largest of neither, so candidate generation can skip each item's largest group. A
    hot group is the largest for its members, so it is only looked up afterwards, never self-joined.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    with_sizes = join_lookup(memberships, group_sizes, "group", "inner")
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("groups"), F.max(F.struct("size", "group")).alias("largest")
    )
    prefix_memberships = (
        join_lookup(with_sizes.filter(F.col("size") > 1), item_stats, "item", "inner")
        .filter(F.col("group") != F.col("largest.group"))
        .select("group", F.struct("largest", "item", "groups").alias("member"))
    )
    candidates = _count_pairs(Staged(prefix_memberships).rows)

    # The largest group of `first` is no larger than that of `second`, so only it can be uncounted.
    keyed_candidates = candidates.withColumns(
        {"item": F.col("second.item"), "group": F.col("first.largest.group")}
    )
    verified = join_lookup(
        keyed_candidates, memberships.withColumn("extra", F.lit(1)), ["item", "group"]
    )
    pair_items = [
        F.struct(f"{side}.item", f"{side}.groups") for side in ("first", "second")
    ]
    a = F.least(*pair_items)
    b = F.greatest(*pair_items)
    return verified.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        (F.col("count") + F.coalesce("extra", F.lit(0))).alias("shared"),
        a["groups"].alias("groups_a"),
        b["groups"].alias("groups_b"),
    ).filter(F.col("shared") >= 2)


def _count_pairs(prefix_memberships: DataFrame) -> DataFrame:
    """Count the prefix groups shared by each pair of members, with `first` < `second`.

    Groups that are still large are salted by `tile` to distribute the self-join across tasks.
    """
    num_tiles = F.ceil(F.count("*") / _ITEMS_PER_TILE)
    tiled = join_lookup(
        prefix_memberships,
        prefix_memberships.groupBy("group").agg(num_tiles.alias("tiles")),
        "group",
        "inner",
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    assigned_tile = F.pmod(F.xxhash64("member.item"), "tiles")
    left = tiled.select(
        "group", all_tiles.alias("tile"), F.col("member").alias("first")
    )
    right = tiled.select(
        "group", assigned_tile.alias("tile"), F.col("member").alias("second")
    )
    return (
        repartition_for_fan_out(left, "group", "tile")
        .join(repartition_for_fan_out(right, "group", "tile"), ["group", "tile"])
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .count()
    )
