"""Tests for the corpus pipeline. Each stage's output is validated against that stage's input."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_near_duplicates,
    reference_substring_dedup,
    tokenize_words,
)
from wardlake.llm.queries import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def steps(spark, small_dir, tmp_path_factory):
    """Return each stage's input and output rows, keyed by stage name."""
    docs = read_table(spark, small_dir, "documents")
    output_dir = tmp_path_factory.mktemp("stages")
    steps = {}
    for name, stage in STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        stage(spark, docs, small_dir).write.parquet(str(output_dir / name))
        steps[name] = collect_records(docs), collect_records(
            docs := spark.read.parquet(str(output_dir / name))
        )
    return steps


def test_quality_filter_drops_only_low_quality_documents(spark, small_dir, steps):
    retained_ids = {row.doc_id for row in steps["quality_classifier"][1]}
    labels = collect_records(read_table(spark, small_dir, "labels"))
    assert all(label.doc_id in retained_ids for label in labels if label.quality)
    assert sum(
        (label.doc_id in retained_ids) == label.quality for label in labels
    ) >= 0.95 * len(labels)


def test_near_dedup_keeps_one_document_per_cluster(steps):
    before, after = steps["minhash_near_dedup"]
    expected_ids = [
        doc_id
        for doc_id, _, _, is_canonical in reference_near_duplicates(
            {row.doc_id: row.text for row in before}, 5
        )
        if is_canonical
    ]
    assert sorted(row.doc_id for row in after) == sorted(expected_ids) and len(
        after
    ) < len(before)


def test_substring_dedup_removes_repeated_passages(steps):
    before, after = steps["suffix_array_dedup"]
    expected = reference_substring_dedup({row.doc_id: row.text for row in before}, 100)
    sources = {row.doc_id: row.source for row in before}
    assert {row.doc_id for row in after} == {
        doc_id for doc_id, (_, remaining_bytes) in expected.items() if remaining_bytes
    }
    assert any(spans for spans, _ in expected.values())
    for row in after:
        spans, remaining_bytes = expected[row.doc_id]
        assert 0 <= len(row.text.encode()) - len(remaining_bytes) <= 6 * len(spans)
        assert (row.n_chars, row.source) == (len(row.text), sources[row.doc_id])


def test_mixing_upsamples_and_every_row_is_packed(steps):
    words_before, words_after = (
        sum(len(tokenize_words(row.text)) for row in rows)
        for rows in steps["source_mixing"]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    mixed, chunks = steps["best_fit_packing"]
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in chunks if row.piece == 0
    )


def test_full_run_matches_stage_by_stage_output(spark, small_dir, steps):
    assert_same_rows(
        run(spark, small_dir),
        [vars(row).values() for row in steps["best_fit_packing"][1]],
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, "no id"),
        *[(5003, "again", "en", "web", 5)] * 2,
    ]
    result = stage(spark, documents(spark, rows, DOCUMENTS_SCHEMA), small_dir)
    assert name == "best_fit_packing" or result.columns == DOCUMENT_COLUMNS
    assert {row.doc_id for row in collect_records(result)} >= set(
        range(5000, 5000 + len(EDGE_CASE_TEXTS))
    )
    assert stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), small_dir).count() == 0
