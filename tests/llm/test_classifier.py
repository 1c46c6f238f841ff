"""Tests for the subword classifier, covering held-out accuracy and the scoring formula."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, when

from tests.compare import collect_records, collect_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from wardlake.llm.queries import (
    is_held_out,
    train_quality_model,
    quality_scores,
    read_table,
)
from wardlake.llm.subword_classifier import (
    ClassifierSettings,
    SubwordClassifier,
    train_classifier,
)

FAST_SETTINGS = ClassifierSettings(classes=3, steps=3000, shard_examples=200)
LABELS_SCHEMA = "doc_id long, label int"


def make_suffix_labeled_text(rng: random.Random, label: int) -> str:
    """Generate random words in which only the suffix predicts the label."""
    return " ".join(
        word + ("ung", "ción", "ly")[label]
        for word in prose(rng, rng.randint(10, 40)).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    docs = [(i, make_suffix_labeled_text(rng, i % 3)) for i in range(600)] + [
        (None, "no id"),
        (0, None),
        (600, None),
    ]
    labels = [(i, i % 3) for i in range(601)] + [
        (None, 1),
        (1, None),
        (2, 2),
        (3, 7),
        (999, 0),
    ]
    return train_classifier(
        documents(spark, docs),
        documents(spark, labels, LABELS_SCHEMA),
        settings=FAST_SETTINGS,
    )


def test_classifies_unseen_words_by_subwords(spark, model):
    rng = random.Random(17)
    docs = documents(
        spark, [(i, make_suffix_labeled_text(rng, i % 3)) for i in range(150)]
    )
    scored = collect_rows(
        docs.select(
            "doc_id", array(*(model.probability("text", label) for label in range(3)))
        )
    )
    assert all(
        np.argmax(probs) == doc_id % 3 and sum(probs) == pytest.approx(1)
        for doc_id, probs in scored
    )


def test_score_is_softmax_of_mean_embedding(spark, model):
    rng = random.Random(18)
    texts = [
        *EDGE_CASE_TEXTS,
        "again again again",
        make_suffix_labeled_text(rng, 0) + " " + prose(rng, 100_000),
    ]
    scores = dict(
        collect_rows(
            documents(spark, enumerate(texts)).select(
                "doc_id", model.probability("text")
            )
        )
    )
    for doc_id, text in enumerate(texts):
        ((feature_ids, weights),) = FAST_SETTINGS.bags(pa.array([text], pa.string()))
        exp_logits = np.exp(weights @ model.embeddings[feature_ids] @ model.output)
        assert scores[doc_id] == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-4
        )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = SubwordClassifier.load(spark, str(tmp_path / "model"))
    scores = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        model.probability("text"), loaded.probability("text")
    )
    assert all(
        original_score == loaded_score
        for original_score, loaded_score in scores.collect()
    )


def test_word_features_include_character_ngrams():
    features = ClassifierSettings(ngram_sizes=(3, 4)).features(
        pa.array(["café cafés a"])
    )
    first, second, _ = np.split(features.subwords, features.subword_bounds[1:-1])
    assert np.diff(features.subword_bounds).tolist() == [1 + 4 + 3, 1 + 5 + 4, 1 + 1]
    assert len(set(first) & set(second)) == len([" ca", "caf", "afé", " caf", "café"])


def test_empty_training_set_gives_uniform_probabilities(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    empty_docs = documents(spark, [])
    untrained = train_classifier(empty_docs, make_df(spark, LABELS_SCHEMA, [(1, 0)]))
    assert collect_rows(docs.select(untrained.probability("text"))) == [(0.5,), (0.5,)]
    assert empty_docs.select(untrained.probability("text")).count() == 0


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    labels = read_table(spark, small_dir, "labels")
    flipped = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    baseline = train_quality_model(docs, labels)
    retrained = train_quality_model(docs.repartition(5), flipped)
    assert np.array_equal(baseline.embeddings, retrained.embeddings)


def test_query_meets_min_recall_on_held_out_documents(spark, medium_dir):
    scored = quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    rows = collect_records(scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )
