"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    apply_random_edits,
    reference_near_duplicates,
    prose,
    reference_connected_components,
)
from wardlake.llm.arrays import union_components
from wardlake.llm.bottom_k import min_sketch_overlap, near_duplicates
from wardlake.llm.linking import link_within_groups, min_label_components
from wardlake.llm.queries import near_duplicate_documents


def make_edge_case_texts() -> dict[int, str | None]:
    """Generate near-threshold duplicates, a chain of cumulative edits, shared boilerplate, and very short and long texts."""
    rng = random.Random(1)
    original = prose(rng, 200)
    boilerplate = prose(rng, 80)
    long_text = prose(rng, 60_000)
    texts = [apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(120)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 60))}" for _ in range(80)]
    texts += [prose(rng, 150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[:50_000] + prose(rng, 50_000),
        original.upper(),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b",
        "é",
        "É",
        "x " * 50,
        "x " * 9,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(4, 80, 16), (5, 80, 1024), (2, 50, 1024)]
)
def test_clusters_match_brute_force(splitting_spark, width, percent, block_rows):
    texts = make_edge_case_texts()
    docs = documents(splitting_spark, texts.items())
    result = near_duplicates(
        docs, shingle_words=width, threshold=percent / 100, block_rows=block_rows
    )
    assert_same_rows(result, reference_near_duplicates(texts, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 400)),
        (2, make_text("a", 500)),
        (3, make_text("b", 400)),
        (4, make_text("b", 501)),
    ]
    expected = [
        (1, 400, 1, True),
        (2, 500, 1, False),
        (3, 400, 3, True),
        (4, 501, 4, True),
    ]
    assert_same_rows(near_duplicates(documents(spark, rows)), expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "b"), (1, "a"), (1, "b"), (1, None), (2, "b"), (2, "b"), (3, "a")]
    assert_same_rows(
        near_duplicates(documents(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True)],
    )


def test_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_min_sketch_overlap_bounds_false_negative_rate():
    overlaps = np.random.default_rng(0).binomial(64, 0.8, 1_000_000)
    min_overlap = min_sketch_overlap(64, 0.8, 1e-3)
    assert (overlaps < min_overlap).mean() <= 1e-3 < (overlaps <= min_overlap).mean()
    assert min_sketch_overlap(64, 1.0, 1e-6) == 64


def test_large_duplicate_cluster_uses_one_tile_per_block(spark):
    tile_count = spark.sparkContext.accumulator(0)

    def link_all(payloads, roots):
        tile_count.add(1)
        return union_components(roots, np.zeros(len(roots), int), np.arange(len(roots)))

    nodes = spark.range(2000).selectExpr(
        "0L AS group", "id AS node", "1 AS weight", "id AS payload"
    )
    components = link_within_groups(
        nodes.drop("payload"), nodes.select("node", "payload"), link_all, 100
    )
    assert_same_rows(components.rows, [(node, 0) for node in range(2000)])
    assert tile_count.value == 20


def test_connected_components_merge_across_tasks(splitting_spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [
        (999, 999)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = min_label_components(
        make_df(splitting_spark, "a long, b long", edges), links_per_task=100
    ).rows
    assert_same_rows(
        actual.where("node != component"),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, small_dir),
        small_dir,
        "near_duplicate_documents",
    )
