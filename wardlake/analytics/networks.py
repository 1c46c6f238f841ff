"""Graph analytics on patient handoffs between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from wardlake.analytics.stays import ADMISSION_ORDER
from wardlake.operators.graph import detect_communities, page_rank
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import sort_within_keys, lag
from wardlake.sources.scratch import Materialized, snapshot


def handoff_network(encounters: DataFrame) -> tuple[Materialized, DataFrame]:
    """Build the handoff graph: provider nodes with their handoff counts, and ``source, target, weight`` edges.

    A handoff is two consecutive encounters of a patient with different providers.
    """
    visits = encounters.dropna(subset=["provider_id", "admit_time"]).select(
        "patient_id", "provider_id", *ADMISSION_ORDER
    )
    lagged_visits = (
        sort_within_keys(visits, ["patient_id"], ADMISSION_ORDER)
        .scan(last_provider=lag("provider_id"))
        .rows
    )
    # Visits that are not handoffs get a null source and zero weight, which keeps their providers in the graph.
    edges = lagged_visits.selectExpr(
        "nullif(last_provider, provider_id) AS source", "provider_id AS target"
    )
    weighted_edges = snapshot(
        edges.groupBy("source", "target").agg(count("source").alias("weight"))
    ).rows
    providers = (
        weighted_edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, incoming, outgoing)"
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("in_weight"), F.sum("outgoing").alias("out_weight")
        )
        .withColumn("degree", col("in_weight") + col("out_weight"))
    )
    return snapshot(providers), weighted_edges.where("source IS NOT NULL")


def provider_handoff_rank(encounters: DataFrame) -> DataFrame:
    """Compute each provider's PageRank in the handoff graph, scaled to mean 1 and within 0.1% of its converged value."""
    providers, handoffs = handoff_network(encounters)
    return providers.rows.join(page_rank(providers, handoffs), "node").selectExpr(
        "node AS provider_id",
        "in_weight AS handoffs_in",
        "out_weight AS handoffs_out",
        "score",
    )


def provider_communities(encounters: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each provider to a community in the handoff graph, identified by its smallest provider id.

    ``handoffs`` counts the provider's handoffs in both directions, and ``handoffs_within`` those inside the community.
    """
    providers, handoffs = handoff_network(encounters)
    members = detect_communities(providers, handoffs, seed)

    for endpoint in ("source", "target"):
        labels = members.derive(members.rows.toDF(endpoint, f"{endpoint}_community"))
        handoffs = salted_join(
            handoffs, labels, [endpoint], spread_by=["source", "target"]
        )
    internal_handoffs = (
        handoffs.where("source_community = target_community")
        .select(explode(array("source", "target")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("handoffs_within"))
    )
    communities = members.rows.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return (
        salted_join(
            members.rows, members.derive(communities), ["community"], spread_by=["node"]
        )
        .join(providers.rows, "node")
        .join(internal_handoffs, "node", "left")
        .selectExpr(
            "node AS provider_id",
            "community_id",
            "community_size",
            "degree AS handoffs",
            "handoffs_within",
        )
        .fillna(0, ["handoffs_within"])
    )
