"""Graph algorithms implemented as iterative joins.

Each runs to convergence, with no iteration limit. Every pass is staged in shared storage, which
truncates the lineage and means that losing an executor costs at most part of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import sum_or_zero
from tillflow.operators.joins import join_lookup
from tillflow.operators.series import explode_rows, union_by_name
from tillflow.sources.scratch import Staged

_STEPS_PER_PASS = 5
_MIN_TOLERANCE = 1e-13


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the undirected `edges` (`a`, `b`), ignoring self-loops.

    Returns `node` and `label`, a representative node of its component. Each pass contracts every
    node into the one with the lowest hash within two hops, reseeding the hash each time. That
    shrinks the graph by a constant factor, so a chain of n nodes takes about log n passes.
    """
    contractions: list[Staged] = []
    graph = Staged(_deduplicate_edges(edges))
    while graph.stats["count"]:
        contractions.append(
            Staged(_assign_local_labels(graph.rows, seed=len(contractions)))
        )
        relabelled = graph.rows
        for endpoint in ("a", "b"):
            relabelled = join_lookup(
                relabelled,
                contractions[-1].rows.withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            relabelled = relabelled.withColumn(endpoint, F.col("label")).drop("label")
        contracted = Staged(_deduplicate_edges(relabelled))
        graph.release()
        graph = contracted

    if not contractions:
        return graph.rows.toDF("node", "label")
    labels = contractions.pop().rows
    for contraction in reversed(contractions):
        resolved = join_lookup(contraction.rows, labels.toDF("label", "final"), "label")
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _assign_local_labels(edges: DataFrame, seed: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    symmetric_edges = edges.select(
        explode_rows([{"node": a, "next": b}, {"node": b, "next": a}])
    )
    node_label, neighbour_label = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("label")
        )
        for name in ("node", "next")
    )
    one_hop_min = symmetric_edges.groupBy("node").agg(
        F.min(F.least(node_label, neighbour_label)).alias("least")
    )
    return (
        join_lookup(
            symmetric_edges,
            one_hop_min.withColumnRenamed("node", "next"),
            "next",
            "inner",
        )
        .groupBy("node")
        .agg(F.min("least")["label"].alias("label"))
    )


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the distinct `item`s of `sources`.

    Items that share a `group` are neighbours. Returns each reachable `item`, its distance in
    `hops`, and its nearest `source` (the smallest on a tie). The search alternates between items
    and groups, which avoids generating all pairs of a group's members.
    """
    # Most groups have a single item and connect nothing; pruning them makes every pass read less.
    multi_item_groups = memberships.groupBy("group").count().filter(F.col("count") > 1)
    edges = Staged(join_lookup(memberships, multi_item_groups, "group", "left_semi"))
    initial = sources.select(
        "item", F.lit(0).alias("hops"), F.col("item").alias("source")
    )
    min_source = F.min("source").alias("source")
    frontiers = [Staged(initial)]
    while frontiers[-1].stats["count"]:
        frontier_edges = join_lookup(edges.rows, frontiers[-1].rows, "item", "inner")
        with edges, Staged(
            frontier_edges.groupBy("group").agg(min_source)
        ) as visited_groups:
            neighbours = join_lookup(edges.rows, visited_groups.rows, "group", "inner")
            # Each group is traversed once, so its only visited items are in the current frontier.
            unvisited = (
                neighbours.groupBy("item")
                .agg(min_source)
                .join(frontiers[-1].rows, "item", "anti")
            )
            frontiers.append(
                Staged(unvisited.withColumn("hops", F.lit(len(frontiers))))
            )
            edges = Staged(
                join_lookup(edges.rows, visited_groups.rows, "group", "left_anti")
            )
    edges.release()
    return sources.sparkSession.read.schema(initial.schema).parquet(
        *(frontier.path for frontier in frontiers)
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its root, the ancestor that has no `parent` in `edges`.

    Returns `node`, `root` and `depth`, excluding nodes that lead into a cycle. Pointer jumping
    doubles the distance covered in each pass. Once a pass resolves no node, all remaining nodes
    are in a cycle or lead into one.
    """
    unresolved_count = F.count_if(~F.col("settled"))
    initial = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    state = Staged(initial, unsettled=unresolved_count)
    while state.stats["unsettled"]:
        ancestors = state.rows.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("onward"),
        )
        updated = join_lookup(
            state.rows.filter("NOT settled"), ancestors, "root"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.settled, true) AS settled",
        )
        previous = state
        state = Staged(
            previous.rows.filter("settled").unionByName(updated),
            unsettled=unresolved_count,
        )
        previous.release()
        if state.stats["unsettled"] == previous.stats["unsettled"]:
            break
    return state.rows.filter("settled").drop("settled")


def compute_pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute PageRank over distinct `edges` with columns `source`, `target` and `weight`.

    Returns `node` and its normalised rank `share`, once a pass changes the ranks by at most
    `tolerance` in L1 norm. The input is read several times.
    """
    if not 0 <= damping < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"damping must be in [0, 1) and tolerance at least {_MIN_TOLERANCE}"
        )
    with Staged(_build_transitions(edges, damping)) as transitions:
        # Weighted in-degree is a good initial estimate of the stationary distribution.
        initial_ranks = transitions.rows.groupBy(F.col("target").alias("node")).agg(
            (sum_or_zero("weight") + 1.0).alias("visits"), F.max("jumps").alias("jumps")
        )
        state = _stage_rank_state(initial_ranks.withColumn("before", F.lit(0.0)))
        while (
            state.stats["count"]
            and state.stats["moved"] > tolerance * state.stats["total"]
        ):
            with state:
                state = _stage_rank_state(
                    _run_power_iterations(transitions.rows, state)
                )
    return state.rows.select(
        "node", (F.col("visits") / F.lit(state.stats["total"])).alias("share")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute transition probabilities (`chance`) and per-node teleport probabilities (`jumps`).

    `jumps` is stored on a zero-probability self-loop, which also keeps nodes with no incoming
    edges from being dropped during iteration.
    """
    outgoing = edges.withColumnRenamed("source", "node")
    out_weights = outgoing.groupBy("node").agg(F.sum("weight").alias("total"))
    transition_prob = damping * F.col("weight") / F.col("total")
    teleport_prob = F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    self_loop_cols = {
        "target": F.col("node"),
        "chance": F.lit(0.0),
        "jumps": teleport_prob,
    }
    transitions = join_lookup(outgoing, out_weights, "node", "inner").withColumn(
        "chance", transition_prob
    )
    return union_by_name(
        [
            transitions,
            join_lookup(nodes, out_weights, "node").withColumns(self_loop_cols),
        ]
    ).drop("total")


def _stage_rank_state(nodes: DataFrame) -> Staged:
    rank = F.col("visits")
    return Staged(
        nodes,
        total=F.sum(rank),
        jumping=F.sum(rank * F.col("jumps")),
        moved=F.sum(F.abs(rank - F.col("before"))),
    )


def _run_power_iterations(transitions: DataFrame, state: Staged) -> DataFrame:
    """Run one pass of power iterations, keeping the previous `visits` as `before`.

    Teleport mass is distributed uniformly, so its size only scales the solution. It is therefore
    held fixed during a pass, which avoids a global aggregation in each iteration.
    """
    teleport_mass = state.stats["jumping"] / state.stats["count"]
    updated_rank = F.sum(F.col("visits") * F.col("chance")) + teleport_mass
    ranks = state.rows.select("node", "visits")
    for _ in range(_STEPS_PER_PASS):
        contributions = join_lookup(transitions, ranks, "node", "inner")
        ranks = contributions.groupBy(F.col("target").alias("node")).agg(
            updated_rank.alias("visits")
        )
    return ranks.join(
        state.rows.selectExpr("node", "jumps", "visits AS before"), "node"
    )
