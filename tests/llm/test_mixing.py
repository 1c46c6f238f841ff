"""Tests for source mixing, checked against hand-computed targets and an exhaustive subset search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_texts, tokenize_words
from wardlake.llm.__main__ import main
from wardlake.llm.mixing import apply_mix, bounded_knapsack, fit_budget, plan_mix
from wardlake.llm.queries import source_mix, training_mix

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_knapsack_matches_exhaustive_search():
    rng = np.random.default_rng(14)
    for _ in range(300):
        sizes, counts = rng.integers(1, 60, 4), rng.integers(0, 6, 4)
        target = int(rng.integers(0, sizes @ counts + 1))
        quotas = bounded_knapsack(sizes, counts, target)
        sums = np.array(list(product(*(range(count + 1) for count in counts)))) @ sizes
        assert (quotas <= counts).all() and sizes @ quotas == min(
            sums, key=lambda total: (abs(total - target), total)
        )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(20_000)
    counts = 10**10 // (sizes + 50) ** 2
    budget = int(sizes @ counts * 0.37)
    quotas = fit_budget(sizes, counts, budget, seed=0, exact_budget=1 << 18)
    assert sizes @ quotas == budget and (quotas <= counts).all()
    for size_range in (slice(1, 100), slice(10_000, None)):
        assert quotas[size_range].sum() / counts[size_range].sum() == pytest.approx(
            0.37, abs=0.005
        )


def test_redistributes_excess_until_no_target_exceeds_cap(splitting_spark):
    # Of 1,500 words, Z (weight 5) is capped at 20 and null (5) at 480. Then a (2) is capped at 600, leaving 400 for é (1).
    sources = [
        name
        for name, size in {"Z": 10, "a": 300, "é": 450, None: 240}.items()
        for _ in range(size // 5)
    ]
    rows = [(i, "a b c d e", name) for i, name in enumerate(sources)]
    plan = training_mix(documents(splitting_spark, rows, SOURCE_DOCS_SCHEMA))
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    capped_sources = [
        ("Z", 10, 20.0, 20, 2),
        ("a", 300, 600.0, 600, 2),
        (None, 240, 480.0, 480, 2),
    ]
    assert_same_rows(totals, [*capped_sources, ("é", 450, 400.0, 400, 1)])


def test_sampling_depends_on_seed_not_partitioning(spark, splitting_spark):
    rng = random.Random(15)
    rows = [
        (i, "w " * (7 if i % 2 else rng.randrange(40)), rng.choice("aab"))
        for i in range(600)
    ]

    def collect_plan(session, seed: int) -> set:
        return set(
            collect_rows(
                plan_mix(
                    documents(session, rows, SOURCE_DOCS_SCHEMA),
                    {"a": 1, "b": 1},
                    budget_share=0.5,
                    seed=seed,
                )
            )
        )

    assert (
        collect_plan(spark, 0)
        == collect_plan(splitting_spark, 0)
        != collect_plan(spark, 1)
    )


def test_plan_includes_edge_case_rows(spark):
    rows = [(i, text, "a") for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 500_000])]
    rows += [
        (None, "no id", None),
        (1, "twice", "a"),
        (1, "twice", "a"),
        (9, None, "wordless"),
    ]
    plan = plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), (1,), budget_share=2)
    expected = [
        (doc_id, len(tokenize_words(text)), 2 * len(tokenize_words(text)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(plan.select("doc_id", "size", "taken"), expected)


def test_applies_plan_with_custom_size_column(spark):
    docs = documents(
        spark,
        [(1, None, "a"), (2, None, "a"), (4, None, "a"), (8, None, "unlisted")],
        SOURCE_DOCS_SCHEMA,
    )
    mixed = apply_mix(docs, plan_mix(docs, {"a": 3}, size="doc_id", budget_share=0.8))
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.select("doc_id"), [(1,), (1,), (2,), (4,), (4,)])


def test_handles_empty_input(spark):
    assert training_mix(documents(spark, [], SOURCE_DOCS_SCHEMA)).count() == 0


def test_cli_writes_plan(spark, small_dir, tmp_path):
    main(["source_mix", "--data", small_dir, "--output", str(tmp_path / "plan")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plan")), source_mix(spark, small_dir)
    )


def test_query_meets_every_source_target(spark, medium_dir):
    plan = collect_records(source_mix(spark, medium_dir))
    sampled_words = Counter()
    sizes = {
        doc_id: len(tokenize_words(text))
        for doc_id, text in load_texts(medium_dir).items()
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    for row in plan:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert all(
        abs(n_words - target) <= 1 for (_, target), n_words in sampled_words.items()
    )
