"""Tests for top-k search and the similarity join against brute-force pairwise dot products."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    reference_connected_components,
)
from wardlake.llm import grid_order
from wardlake.llm.grid_order import near_duplicate_vectors
from wardlake.llm.max_score import Segment, quantize_vector, top_k_matches
from wardlake.llm.queries import near_duplicate_embeddings, nearest_embeddings

EMBEDDINGS = "vec_id long, embedding array<double>"
WEIGHTS = "id long, weights map<long, long>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0, float("-inf")],
]


def brute_force_top_k(docs: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = sorted(
            (-sum(w * doc.get(term, 0) for term, w in query.items()), doc_id)
            for doc_id, doc in docs.items()
        )
        rows += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("lowest", "shard_postings"), [(1, 1 << 19), (-4, 1 << 19), (-4, 1500)]
)
def test_search_matches_brute_force(spark, lowest, shard_postings):
    rng = random.Random(8)

    def random_weights() -> dict[int, int]:
        return {
            int(rng.paretovariate(0.5)): rng.randint(lowest, 4)
            for _ in range(rng.randrange(8))
        }

    docs = {doc_id: random_weights() for doc_id in rng.sample(range(-9000, 9000), 3000)}
    queries = {
        **{query_id: random_weights() for query_id in range(60)},
        98: {},
        99: {-1: 5},
    }
    dfs = (documents(spark, rows.items(), WEIGHTS) for rows in (docs, queries))
    result = top_k_matches(*dfs, k=7, shard_postings=shard_postings, block_postings=100)
    assert_same_rows(result, brute_force_top_k(docs, queries, 7))


def test_frequent_low_weight_term_is_probed_without_full_scan():
    terms = [[0, 1] if doc_id % 500 == 0 else [0] for doc_id in range(5000)]
    segment = Segment(
        pa.table(
            {
                "id": range(5000),
                "terms": terms,
                "weights": [[1, 50][: len(row)] for row in terms],
            }
        )
    )
    _, ids, scores = segment.competitive(
        pa.table({"terms": [[0, 1]], "weights": [[1, 1]]}), np.array([40])
    )
    assert (ids.tolist(), set(scores), segment.postings_read) == (
        list(range(0, 5000, 500)),
        {51},
        20,
    )


@pytest.mark.parametrize("largest", [3, 1000, 1 << 28])
def test_dense_search_is_exact_with_duplicates_and_beyond_double_precision(
    spark, largest
):
    matrix = np.random.default_rng(3).integers(-largest, largest, (3000, 12))
    matrix[::3] = matrix[0]
    docs = {
        doc_id: dict(enumerate(vector)) for doc_id, vector in enumerate(matrix.tolist())
    }
    queries = {doc_id: docs[doc_id] for doc_id in range(0, 3000, 100)}
    dfs = (documents(spark, rows.items(), WEIGHTS) for rows in (docs, queries))
    assert_same_rows(top_k_matches(*dfs), brute_force_top_k(docs, queries, 10))


def test_search_handles_upper_bound_sum_exceeding_int64():
    weights = [[(1 << 33) - 1000 + doc_id] for doc_id in range(64)]
    segment = Segment(
        pa.table(
            {
                "id": range(64),
                "terms": [[term] for term in range(64)],
                "weights": weights,
            }
        )
    )
    queries = pa.table(
        {"terms": [list(range(64))] * 2, "weights": [[1 << 26] * 64] * 2}
    )
    hits = segment.competitive(
        queries, np.array([weights[62][0] << 26, weights[63][0] << 26])
    )
    assert (hits.queries.tolist(), hits.ids.tolist()) == ([0, 0, 1], [62, 63, 63])


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.0005]),
        (2, [0.5, 1.0]),
        (2, [0.5, 1.0]),
        (3, []),
        (4, [1e30, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(5, [1e9, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    vectors = documents(spark, rows, EMBEDDINGS).withColumn(
        "weights", quantize_vector(col("embedding"))
    )
    score = 1024 * 512 - 1024
    large_weight = 1024 * 10**9
    expected = [(1, 1, 5, 1024 * large_weight), (1, 2, 2, score), (1, 3, 3, 0)]
    expected += [(2, 1, 5, 512 * large_weight), (2, 2, 1, score), (2, 3, 3, 0)]
    expected += [(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 4, 0), (3, 4, 5, 0), (4, 1, 3, 0)]
    expected += [
        (5, 1, 1, 1024 * large_weight),
        (5, 2, 2, 512 * large_weight),
        (5, 3, 3, 0),
    ]
    assert_same_rows(
        top_k_matches(vectors, vectors, "vec_id", skip_own_id=True), expected
    )


def test_search_includes_large_weight_document_when_score_fits_int64(spark):
    docs, queries = (
        documents(spark, [(1, {0: weight})], WEIGHTS) for weight in (10**15 + 1, -1001)
    )
    assert_same_rows(top_k_matches(docs, queries), [(1, 1, 1, -1001 * (10**15 + 1))])


def test_search_excludes_only_pairs_whose_score_overflows_int64(spark):
    int64_max = (1 << 63) - 1
    docs = {
        1: {0: int64_max},
        2: {0: int64_max, 1: 1},
        3: {0: int64_max, 1: 1 - int64_max},
        4: {0: -int64_max, 1: -1},
        5: {1: 3},
    }
    queries = {1: {0: 1, 1: 1}, 2: {0: 1 << 40, 1: 1 << 40}}
    dfs = (documents(spark, rows.items(), WEIGHTS) for rows in (docs, queries))
    expected = [
        (1, 1, 1, int64_max),
        (1, 2, 5, 3),
        (1, 3, 3, 1),
        (1, 4, 4, -int64_max - 1),
    ]
    assert_same_rows(
        top_k_matches(*dfs), [*expected, (2, 1, 5, 3 << 40), (2, 2, 3, 1 << 40)]
    )


def test_search_handles_empty_documents_or_queries(spark):
    df = documents(spark, [(1, {1: 1, 2: None})], WEIGHTS)
    empty_df = documents(spark, [], WEIGHTS)
    assert [
        top_k_matches(*dfs).count()
        for dfs in ((df, empty_df), (empty_df, df), (df, df))
    ] == [0, 0, 1]


def brute_force_near_duplicates(matrix: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()) - 1, root, node == root)
        for node, root in components.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(3, 0.998, 40), (12, 0.9, 1200), (64, 0.9, 4096)],
)
def test_join_matches_brute_force(splitting_spark, dimensions, threshold, block_rows):
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(2000, dimensions))
    matrix[:300] = matrix[300:600] + rng.normal(size=(300, dimensions)) * 0.45
    matrix[600:800] = matrix[0]
    matrix[800:900] = 7 * matrix[1] + rng.normal(size=(100, dimensions)) * 0.01
    vectors = documents(splitting_spark, enumerate(matrix.tolist()), EMBEDDINGS)
    result = near_duplicate_vectors(
        vectors, threshold=threshold, block_values=block_rows * dimensions
    )
    assert_same_rows(result, brute_force_near_duplicates(matrix, threshold))


def test_large_near_duplicate_cluster_is_counted_without_enumerating_pairs(monkeypatch):
    matrix = 1 + np.random.default_rng(22).normal(size=(5000, 8)) * 0.01
    points = {
        "node": range(5000),
        "place": range(5000),
        "block": [0] * 5000,
        "copies": [2] * 5000,
    }
    monkeypatch.delattr(grid_order, "_links")
    tile = pa.table(
        {**points, "vector": matrix.tolist(), "coordinates": [[0.0]] * 5000}
    )
    result = grid_order._join_tile(0.9, 0.2**0.5, tile)
    assert (set(result["links"]), set(result["root"]), len(result["node"])) == (
        {9998},
        {0},
        5000,
    )


def test_cosines_near_threshold_are_compared_in_double_precision():
    rng = np.random.default_rng(24)
    axes = np.linalg.qr(rng.normal(size=(600, 64, 2)))[0]
    cosines = 0.9 + np.resize([1e-11, -1e-11], (600, 1))
    matrix = np.vstack(
        [axes[..., 0], cosines * axes[..., 0] + np.sqrt(1 - cosines**2) * axes[..., 1]]
    )
    points = {
        "node": range(1200),
        "place": range(1200),
        "block": [0] * 600 + [1] * 600,
        "copies": [1] * 1200,
    }
    tile = pa.table(
        {**points, "vector": matrix.tolist(), "coordinates": [[0.0]] * 1200}
    )
    result = grid_order._join_tile(0.9, 0.2**0.5, tile)
    assert result["node"].tolist() == list(range(0, 1200, 2)) and set(
        result["links"]
    ) == {1}


def test_distant_block_pairs_are_pruned(spark):
    points = spark.range(300).select(
        col("id").alias("block"), array(col("id") / 10).alias("coordinates")
    )
    pairs = grid_order._candidate_block_pairs(points, 300, 1, epsilon=0.15)
    assert_same_rows(
        pairs.rows, [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    )


def test_join_handles_edge_case_vectors(spark):
    singletons = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [4.0, 3.0]),
        (None, [1.0, 0.0]),
    ]
    result = near_duplicate_vectors(
        documents(spark, [*rows, *enumerate(singletons, 10)], EMBEDDINGS), threshold=0.8
    )
    expected_cluster = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert_same_rows(
        result,
        expected_cluster + [(i, 0, i, True) for i in range(10, 10 + len(singletons))],
    )


def test_join_handles_empty_input(spark):
    assert near_duplicate_vectors(documents(spark, [], EMBEDDINGS)).count() == 0


@pytest.mark.parametrize("query", [nearest_embeddings, near_duplicate_embeddings])
def test_queries_match_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), medium_dir, query.__name__)
