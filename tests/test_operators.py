"""Test the generic operators against naive Python reference implementations."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.tables import at, make_df, collect_sorted
from tillflow.operators import pairs
from tillflow.operators.graph import (
    find_connected_components,
    compute_shortest_distances,
    find_roots,
    compute_pagerank,
)
from tillflow.operators.joins import join_as_of
from tillflow.operators.ordered import (
    compute_exact_quantiles,
    next_value,
    previous_value,
    with_window_measures,
    preceding_sum,
    partition_sum,
)


def test_window_measures_span_bucket_boundaries(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, 5),
        ("a", 15, None),
        ("a", 95, 7),
        ("a", 96, 1),
        ("b", 50, 2),
    ]
    value = F.col("value")
    result_df = with_window_measures(
        make_df(spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
        10,
        last=previous_value(value),
        next_at=next_value(F.col("at")),
        so_far=preceding_sum(value),
        total=partition_sum(value),
    )
    assert [row[3:] for row in collect_sorted(result_df)] == [
        (None, 2, 0, 13),
        (None, 15, 0, 13),
        (5, 95, 5, 13),
        (5, 96, 5, 13),
        (7, None, 12, 13),
        (None, None, 0, 2),
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randrange(-5, 5) * rng.choice([1, 10**7]) for _ in range(size))
        for size in (1, 2, 5, 101)
    }
    df = make_df(
        spark,
        "key int, value bigint",
        [(key, v) for key in groups for v in groups[key]],
    )
    assert collect_sorted(compute_exact_quantiles(df, ["key"], "value", 5)) == [
        (
            n,
            n,
            values[0],
            values[-1],
            [values[math.ceil(j * n / 5) - 1] for j in range(1, 5)],
        )
        for n, values in groups.items()
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_version(spark, forward):
    rng = random.Random(2)
    left_rows, versions = (
        [
            (n, rng.choice(["a", "a", "b", None]), at(rng.randrange(40) * 20))
            for n in range(count)
        ]
        for count in (200, 40)
    )

    def find_nearest_seq(key, timestamp):
        key_versions = [(t, seq) for seq, k, t in versions if k == key]
        candidates = [
            (t, seq)
            for t, seq in key_versions
            if (t >= timestamp if forward else t <= timestamp)
        ]
        return (min if forward else max)(candidates)[1] if candidates and key else None

    joined_df = join_as_of(
        make_df(spark, "no int, key string, time timestamp", left_rows),
        make_df(spark, "seq bigint, key string, time timestamp", versions),
        "key",
        "time",
        "time",
        forward=forward,
    )
    assert collect_sorted(joined_df, "no", "found.seq") == [
        (row_id, find_nearest_seq(key, t)) for row_id, key, t in left_rows
    ]


def test_cooccurring_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_ITEMS_PER_TILE", 3)
    rng = random.Random(3)
    groups = {
        str(item): set(rng.sample(range(12), rng.randint(1, 5))) for item in range(40)
    }
    memberships_df = make_df(
        spark, "item string, `group` int", [(i, g) for i in groups for g in groups[i]]
    )
    assert collect_sorted(pairs.find_cooccurring_pairs(memberships_df)) == [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= 2
    ]


def test_group_containing_all_items_does_not_cause_pair_explosion(spark):
    memberships_df = spark.range(200_000).selectExpr(
        "id item", "explode(array(-1, id DIV 2)) `group`"
    )
    pairs_df = pairs.find_cooccurring_pairs(memberships_df)
    assert collect_sorted(
        pairs_df.groupBy("shared", F.expr("item_b - item_a")).count()
    ) == [(2, 1, 100_000)]


def test_connected_components_span_long_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, 1000 + n) for n in range(1, 300)]
    components_df = find_connected_components(
        make_df(spark, "a int, b int", [*chain, *star, (2000, 2001), (2001, 2000)])
    )
    stats_df = (
        components_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("label")
    )
    assert collect_sorted(stats_df) == [
        (0, 400, 401),
        (1000, 1299, 300),
        (2000, 2001, 2),
    ]


def test_shortest_distances_pick_nearest_source_then_smallest_id(spark):
    chain = [
        (item, group)
        for group, edge in enumerate(["za", "ab", "bc", "cy"])
        for item in edge
    ]
    distances_df = compute_shortest_distances(
        make_df(spark, "item string, `group` int", [*chain, ("apart", 9)]),
        make_df(spark, "item string", [("z",), ("y",), ("alone",)]),
    )
    assert collect_sorted(distances_df, "item", "hops", "source") == [
        ("a", 1, "z"),
        ("alone", 0, "alone"),
        ("b", 2, "y"),
        ("c", 1, "y"),
        ("y", 0, "y"),
        ("z", 0, "z"),
    ]


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 301)]
    cycles = [(500, 500), (600, 601), (601, 602), (602, 600), (700, 600)]
    roots_df = find_roots(make_df(spark, "node int, parent int", chain + cycles))
    assert collect_sorted(roots_df) == [(n, 0, n) for n in range(1, 301)]


def test_pagerank_solves_balance_equations(spark):
    dead_end = [(1, 2, 1)]
    spider_trap = [(0, 3, 1), (3, 4, 2), (4, 3, 2)]
    unreachable = [(5, 0, 1)]
    edges = [(0, 0, 2), (0, 1, 5), (1, 0, 3), *dead_end, *spider_trap, *unreachable]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[2] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix.T, np.full(6, 0.15 / 6)
    )

    ranks_df = compute_pagerank(
        make_df(spark, "source int, target int, weight int", edges), 0.85, 1e-7
    )
    assert [rank for _, rank in collect_sorted(ranks_df)] == pytest.approx(
        expected, abs=1e-7
    )
