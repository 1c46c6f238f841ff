"""Iterative graph algorithms on DataFrames.

Every iteration is snapshotted to shared storage, which keeps query plans small and limits recomputation after an
executor loss to one iteration. Skew from high-degree nodes is handled by ``salted_join`` and map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import Materialized, snapshot

# Maximum fraction of nodes that may change community in one iteration.
_MOVE_FRACTION = 0.9


def connected_components(edges: DataFrame) -> Materialized:
    """Return ``node, component`` for every node in the edges ``a, b``, ignoring self-loops.

    Each component is labelled with an arbitrary member. Every iteration contracts each node into the lowest-ranked
    node of its neighbourhood, until no edges remain. Ranking by id collapses a star in one step, and ranking by a
    fresh hash shortens any chain by a constant factor, so the two rankings alternate.
    """
    mappings: list[Materialized] = []
    remaining = snapshot(edges.where("a != b").select("a", "b"))
    while remaining.count or not mappings:
        rank = xxhash64(lit(len(mappings)), "other") if len(mappings) % 2 else lit(0)
        representative = min_by("other", struct(rank, "other"))
        neighbourhoods = remaining.rows.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        mapping = snapshot(
            neighbourhoods.groupBy("node").agg(representative.alias("component"))
        )
        merged = _relabel(_relabel(remaining.rows, "a", mapping), "b", mapping).where(
            "a != b"
        )
        remaining = snapshot(
            merged.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        mappings.append(mapping)

    labels = mappings.pop()
    while mappings:
        labels = snapshot(_relabel(mappings.pop().rows, "component", labels))
    return labels


def _relabel(df: DataFrame, column: str, labels: Materialized) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.derive(labels.rows.toDF(column, "_label"))
    joined = salted_join(df, lookup, [column], "left", spread_by=df.columns)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> Materialized:
    """Return the ``node`` values reachable from ``start_nodes`` along acyclic ``node, successor`` edges.

    Uses pointer jumping: each iteration doubles the span of every edge, so a chain of n nodes takes log n iterations.
    """

    def save_state(pointers: DataFrame, reached: DataFrame) -> Materialized:
        state = (
            pointers.unionByName(
                reached.withColumn("reached", lit(True)), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                F.max("successor").alias("successor"),
                bool_or("reached").alias("reached"),
            )
            .where("reached OR successor IS NOT NULL")
        )
        return snapshot(
            state, unfinished=count_if(col("reached") & isnotnull("successor"))
        )

    state = save_state(edges.select("node", "successor"), start_nodes.select("node"))
    while state.metrics["unfinished"]:
        pointers = state.rows.where("successor IS NOT NULL").select("node", "successor")
        next_hops = state.derive(pointers.toDF("successor", "beyond"))
        two_hops = salted_join(pointers, next_hops, ["successor"], spread_by=["node"])
        endpoints = explode(array_compact(array("node", "successor"))).alias("node")
        state = save_state(
            two_hops.selectExpr("node", "beyond AS successor"),
            state.rows.where("reached").select(endpoints),
        )
    return state.derive(state.rows.where("reached").select("node"))


def page_rank(
    nodes: Materialized,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    snapshot_interval: int = 6,
) -> DataFrame:
    """Compute weighted PageRank and return ``node, score``, normalized to a mean of 1.

    Expects nodes as ``node, out_weight`` and edges as ``source, target, weight``, without self-loops.

    The scores are proportional to the solution of ``x - damping * P'x = base`` for any constant base, which also
    handles dangling nodes. Iteration stops once the left-hand side varies by a factor of at most ``1 + tolerance``
    across nodes, which guarantees that every score is within ``tolerance`` of its limit.
    """
    scores = nodes.rows.select("node", lit(1.0).alias("score"))
    if not nodes.count:
        return scores
    out_weights = nodes.derive(nodes.rows.selectExpr("node AS source", "out_weight"))
    transitions = salted_join(
        edges, out_weights, ["source"], spread_by=["target"]
    ).select(
        "source",
        col("target").alias("node"),
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    # Zero-weight self-loops retain nodes without incoming edges and give each node access to its previous score.
    links = snapshot(
        transitions.union(nodes.rows.select("node", "node", lit(0.0)))
    ).rows
    incoming_score = F.sum(col("share") * col("score"))
    old_score = F.max(when(col("source") == col("node"), col("score"))).alias(
        "old_score"
    )

    base = 1 - damping
    while True:
        for _ in range(snapshot_interval):
            source_scores = nodes.derive(scores.selectExpr("node AS source", "score"))
            contributions = salted_join(
                links, source_scores, ["source"], spread_by=["node"]
            )
            scores = contributions.groupBy("node").agg(
                (base + incoming_score).alias("score"), old_score
            )
        lhs = base + col("old_score") - col("score")
        bounds = {"low": F.min(lhs), "high": F.max(lhs)}
        state = snapshot(scores, **bounds, base=avg(lhs), mean=avg("score"))
        if state.metrics["high"] <= state.metrics["low"] * (1 + tolerance):
            return state.rows.select(
                "node", (col("score") / state.metrics["mean"]).alias("score")
            )
        scores, base = state.rows, state.metrics["base"]


def detect_communities(
    nodes: Materialized, edges: DataFrame, seed: int = 0
) -> Materialized:
    """Detect communities by modularity-based label propagation and return ``node, community``.

    Expects nodes as ``node, degree`` and undirected edges as ``source, target, weight``, without self-loops.

    Nodes move to the neighbouring community with the largest modularity gain (Barber and Clark, 2009) until no
    single move improves modularity. Simultaneous moves can cancel each other's gains. Such an iteration is discarded
    and retried with half as many moves, down to the single node with the largest gain. Modularity therefore only
    increases, which guarantees termination.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    # Zero-weight self-loops make each node's current community one of its candidates.
    with_loops = adjacency.union(nodes.rows.select("node", "node", lit(0)))
    degrees = nodes.derive(nodes.rows.select("node", "degree"))
    links = snapshot(
        salted_join(with_loops, degrees, ["node"], spread_by=["other"]),
        total=F.sum("weight"),
    )

    def evaluate_assignment(df: DataFrame, community: Column) -> Materialized:
        best_moves = _best_moves(
            links,
            nodes.derive(df.select("node", "degree", community.alias("community"))),
        )
        max_gain_node = max_by(
            "node", when(col("advantage") > 0, struct("advantage", "node"))
        )
        return snapshot(best_moves, modularity=F.sum("standing"), keenest=max_gain_node)

    state = evaluate_assignment(nodes.rows, col("node"))
    move_fraction = _MOVE_FRACTION
    iteration = 0
    while state.metrics["keenest"] is not None:
        iteration += 1
        is_sampled = (
            F.abs(xxhash64("node", lit(f"{seed}/{iteration}")) / 2.0**63)
            < move_fraction
        )
        should_move = (is_sampled & ~col("awaits_partner")) | (
            col("node") == state.metrics["keenest"]
        )
        candidate = evaluate_assignment(
            state.rows, when(should_move, col("better")).otherwise(col("community"))
        )
        if candidate.metrics["modularity"] > state.metrics["modularity"]:
            state = candidate
            move_fraction = min(1.5 * move_fraction, _MOVE_FRACTION)
        else:
            move_fraction /= 2
    return state.derive(state.rows.select("node", "community"))


def _best_moves(links: Materialized, state: Materialized) -> DataFrame:
    """Find the community with the largest modularity gain for each node.

    ``standing`` is the node's score in its current community, ``better`` is the best community (possibly the current
    one), and ``advantage`` is the gain from moving there. The scores sum to modularity up to a constant offset and
    scale factor. They are integers, so the sums are exact.
    """
    labels = state.derive(state.rows.selectExpr("node AS other", "community"))
    community_weights = (
        salted_join(links.rows, labels, ["other"], spread_by=["node"])
        .groupBy("node", "degree", "community")
        .agg(
            F.sum("weight").alias("weight"),
            bool_or(col("node") == col("other")).alias("own"),
        )
    )
    sizes = state.rows.groupBy("community").agg(
        F.sum("degree").alias("volume"), count("*").alias("members")
    )

    is_current = col("own")
    degree = col("degree")
    exact_type = "decimal(16, 0)"
    other_volume = col("volume") - when(is_current, degree).otherwise(0)
    gain = (
        col("weight").cast(exact_type) * (links.metrics["total"] or 0)
        - degree.cast(exact_type) * other_volume
    )
    candidate = struct(
        gain.alias("gain"), "own", xxhash64("community"), "community", "members"
    )
    best_candidates = (
        salted_join(
            community_weights, state.derive(sizes), ["community"], spread_by=["node"]
        )
        .groupBy("node", "degree")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("home"),
        )
    )
    return best_candidates.selectExpr(
        "node",
        "degree",
        "home.community",
        "home.gain AS standing",
        "best.community AS better",
        "best.gain - home.gain AS advantage",
        # Two singleton communities would just swap labels, so only the one with the larger label moves.
        "greatest(best.members, home.members) = 1 AND best.community > home.community AS awaits_partner",
    )
