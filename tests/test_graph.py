"""Tests that compare the graph algorithms with small in-memory reference solutions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_records,
    collect_rows,
)
from tests.frames import make_df
from wardlake.analytics.queries import provider_communities, provider_handoff_rank
from wardlake.operators.graph import (
    detect_communities,
    connected_components,
    find_reachable_nodes,
    page_rank,
)
from wardlake.session import MAX_BROADCAST_ROWS, MIN_SPLIT_ROWS
from wardlake.sources.scratch import snapshot


def collect_groups(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def load_handoff_graph(data_dir):
    """Return the sorted provider IDs and the handoff count for each (source, target) provider pair."""
    encounters = collect_records(run_reference_sql(data_dir, "clean_encounters"))
    encounters = [
        row for row in encounters if row.provider_id is not None and row.admit_time
    ]
    encounters.sort(key=lambda row: (row.patient_id, row.admit_time, row.encounter_id))
    transitions = [
        (a.provider_id, b.provider_id)
        for a, b in pairwise(encounters)
        if a.patient_id == b.patient_id
    ]
    return sorted({row.provider_id for row in encounters}), Counter(
        (a, b) for a, b in transitions if a != b
    )


def test_connected_components_handles_long_chains_and_large_stars(splitting_spark):
    chain = random.Random(1).sample(range(200), 200)
    star = range(1000, 1300)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    labels = connected_components(make_df(splitting_spark, "a int, b int", edges))
    assert collect_groups(collect_rows(labels.rows)) == {
        frozenset(chain),
        frozenset(star),
        frozenset({5000, 5001}),
    }


def test_traversal_returns_exactly_the_reachable_nodes(splitting_spark):
    edges_df = make_df(
        splitting_spark,
        "node int, successor int",
        [(n, n + 3 if n < 87 else None) for n in range(90)],
    )
    reachable = find_reachable_nodes(
        edges_df, make_df(splitting_spark, "node int", [(0,), (82,)])
    )
    assert_same_rows(reachable.rows, zip([*range(0, 90, 3), 82, 85, 88]))


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir"])
def test_handoff_rank_matches_exact_page_rank_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    providers, handoffs = load_handoff_graph(data_dir)
    counts = np.array(
        [[handoffs[source, target] for target in providers] for source in providers]
    )
    out_weights = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, counts / np.maximum(out_weights, 1), 1 / len(providers)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(providers)) - 0.85 * transition_matrix.T,
        np.full(len(providers), 0.15),
    )

    rows = sorted(collect_rows(provider_handoff_rank(spark, data_dir)))
    assert [row[:3] for row in rows] == list(
        zip(providers, counts.sum(axis=0), counts.sum(axis=1))
    )
    np.testing.assert_allclose([row[3] for row in rows], exact_scores, rtol=1e-3)


@pytest.fixture
def never_broadcasting(spark):
    session = spark.newSession()
    for key, value in {
        MIN_SPLIT_ROWS: 1,
        MAX_BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(key, value)
    return session


def test_page_rank_scores_star_graph_with_broadcast_disabled(never_broadcasting):
    num_leaves = 50
    nodes = snapshot(
        never_broadcasting.range(num_leaves + 1).selectExpr(
            "id AS node", "sign(id) AS out_weight"
        )
    )
    edges_df = nodes.rows.where("node > 0").selectExpr(
        "node AS source", "0L AS target", "1 AS weight"
    )
    unnormalized_scores = np.array([1 + 0.85 * num_leaves, *[1] * num_leaves])
    scores = [score for _, score in sorted(collect_rows(page_rank(nodes, edges_df)))]
    np.testing.assert_allclose(
        scores, unnormalized_scores / unnormalized_scores.mean(), rtol=1e-3
    )


@pytest.mark.parametrize("session", ["spark", "never_broadcasting"])
def test_detect_communities_recovers_cliques_joined_by_bridge_edges(request, session):
    spark = request.getfixturevalue(session)
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 6, 1),
        (7, 12, 1),
        (13, 18, 1),
    ]
    degrees = [
        (node, sum(weight for *endpoints, weight in edges if node in endpoints))
        for node in [*range(24), 99]
    ]
    nodes = snapshot(make_df(spark, "node int, degree bigint", degrees))
    communities = detect_communities(
        nodes, make_df(spark, "source int, target int, weight bigint", edges)
    )
    assert collect_groups(collect_rows(communities.rows)) == {
        *map(frozenset, cliques),
        frozenset({99}),
    }


def test_most_handoffs_are_within_provider_communities(spark, medium_dir):
    providers, handoffs = load_handoff_graph(medium_dir)
    members = {
        member.provider_id: member
        for member in collect_records(provider_communities(spark, medium_dir))
    }
    assert sorted(members) == providers
    for community in collect_groups(
        (provider, member.community_id) for provider, member in members.items()
    ):
        labels = {
            (members[provider].community_id, members[provider].community_size)
            for provider in community
        }
        assert labels == {(min(community), len(community))}

    internal_handoffs = sum(
        n
        for (a, b), n in handoffs.items()
        if members[a].community_id == members[b].community_id
    )
    assert (
        sum(member.handoffs_within for member in members.values())
        == 2 * internal_handoffs
    )
    degree_fractions = Counter()
    for member in members.values():
        degree_fractions[member.community_id] += member.handoffs / (
            2 * handoffs.total()
        )
    modularity = internal_handoffs / handoffs.total() - sum(
        fraction**2 for fraction in degree_fractions.values()
    )
    assert internal_handoffs / handoffs.total() > 0.6 and modularity > 0.4
