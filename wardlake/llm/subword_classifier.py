"""A fastText-style text classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and the character n-grams of each word are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. Both layers are trained
with stochastic gradient descent. Each task trains a subset of the embedding dimensions on one shard of the examples.
The shard models are then concatenated into one model whose logits are the mean of the per-shard logits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from wardlake.functions.columns import ColumnOrName, as_column
from wardlake.llm.arrays import (
    Words,
    lengths_to_offsets,
    combine_hashes,
    parent_indices,
    concat_ranges,
    split_words,
    to_single_array,
)
from wardlake.llm.frames import (
    Columns,
    select_id_and_text,
    map_groups,
    one_to_a_task,
    hash_partition_id,
    num_partitions_for,
    text_chunk_slices,
)
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import snapshot
from wardlake.sources.shipping import ship_library

# Two embedding rows are reserved and never hashed to. One represents any word that repeats the previous word. The other
# is a bias feature added to every document, weighted like a short sentence, so a few odd words cannot dominate a score.
_STUTTER, _EVERY_TEXT, _RESERVED = 0, 1, 2
_EVERY_TEXT_COUNT = 128

# Keep batches small, since features use far more memory than the raw text.
_BATCH_BYTES = 1 << 20


class _Features(NamedTuple):
    """Embedding indices for a batch: each word's bigram with the previous word, and each vocabulary word's subwords."""

    words: Words
    pairs: np.ndarray
    subwords: np.ndarray
    subword_bounds: np.ndarray


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a seeded hash of their ids. Each task trains
    its ``dimensions`` for ``steps`` steps on about ``shard_examples`` examples. Learning rates decay linearly to zero.
    """

    buckets: int = 1 << 17
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4, 5)
    classes: int = 2
    max_examples: int = 8192
    shard_examples: int = 2048
    steps: int = 16_000
    embedding_rate: float = 32.0
    output_rate: float = 0.1
    seed: int = 0

    def features(self, texts: pa.Array) -> _Features:
        words = split_words(texts)
        hashes = words.hashes()
        current = hashes[words.codes]
        previous = np.zeros(len(words.codes) + 1, np.uint64)
        previous[1:] = current
        previous[words.bounds] = 0
        bigrams = np.where(
            current == previous[:-1],
            _STUTTER,
            self._rows(combine_hashes(previous[:-1] >> np.uint64(1), current)),
        )

        # Pad each word with spaces to distinguish prefix and suffix n-grams from interior ones.
        padded = b"".join(b" %b " % word for word in words.vocabulary).decode(
            errors="replace"
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        starts = np.append(np.flatnonzero(code_points == 0x20)[::2], len(code_points))
        remaining_chars = np.repeat(starts[1:], np.diff(starts)) - np.arange(
            len(code_points)
        )
        feature_ids = np.zeros((len(code_points), 1 + len(self.ngram_sizes)), np.int32)
        feature_ids[starts[:-1], 0] = self._rows(hashes)
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, max(self.ngram_sizes) + 1):
            ngram_hashes = combine_hashes(ngram_hashes, np.roll(code_points, 1 - size))
            if size in self.ngram_sizes:
                feature_ids[:, 1 + self.ngram_sizes.index(size)] = self._rows(
                    ngram_hashes
                ) * (remaining_chars >= size)
        counts = 1 + sum(
            np.maximum(np.diff(starts) - size + 1, 0) for size in self.ngram_sizes
        )
        return _Features(
            words, bigrams, feature_ids[feature_ids > 0], lengths_to_offsets(counts)
        )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(32)
        return (
            (hashes >> shift) * np.uint64(self.buckets - _RESERVED) >> shift
        ).astype(np.int32) + _RESERVED

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their weights for mean pooling."""
        for batch_slice in text_chunk_slices(texts, _BATCH_BYTES):
            words, bigrams, subwords, offsets = self.features(texts[batch_slice])
            for start, end in pairwise(words.bounds.tolist()):
                codes = words.codes[start:end]
                text_subwords = subwords[
                    concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
                ]
                bag = np.concatenate(
                    [
                        text_subwords,
                        bigrams[start:end],
                        np.full(_EVERY_TEXT_COUNT, _EVERY_TEXT, np.int32),
                    ]
                )
                feature_ids, counts = np.unique(bag, return_counts=True)
                yield feature_ids, (counts / len(bag)).astype(np.float32)

    def untrained(self) -> SubwordClassifier:
        """Return the initial model. Embeddings start at zero so that features unseen in training add no signal."""
        output = np.random.default_rng(self.seed).normal(
            size=(self.dimensions, self.classes)
        )
        output -= output.mean(axis=1, keepdims=True)
        return SubwordClassifier(
            self,
            np.zeros((self.buckets, self.dimensions), np.float32),
            output.astype(np.float32),
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model whose size is bounded by its settings."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray

    def probability(self, text: ColumnOrName, label: int = 1) -> Column:
        """Return the probability of ``label`` for each text, without truncation. Null texts are scored as empty."""
        spark = SparkSession.active()
        ship_library(spark)
        # Both layers are linear, so apply the output layer once to the embedding table instead of to every document.
        settings = self.settings
        logits = spark.sparkContext.broadcast((self.embeddings @ self.output).T.copy())

        def score(texts: pa.Array) -> pa.Array:
            batches = (
                texts[batch_slice]
                for batch_slice in text_chunk_slices(texts, _BATCH_BYTES)
            )
            scores = [
                _predict_probabilities(settings, logits.value, batch)[label]
                for batch in batches
            ]
            return pa.array(np.concatenate(scores))

        return arrow_udf(score, "double")(as_column(text).cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        fields = {
            "embeddings": [self.embeddings.tobytes()],
            "output": [self.output.tobytes()],
        }
        spark.createDataFrame(
            pa.table({"settings": [json.dumps(asdict(self.settings))], **fields})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        model_row = spark.read.parquet(path).first()
        return _merge_shard_models(
            ClassifierSettings(**json.loads(model_row.settings)), [model_row]
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train a classifier on zero-based ``labels``, using only the full text of ``docs`` as input.

    Labels that are null or out of range, or that have a null id or no matching document, are ignored. Each document
    yields one example: duplicates resolve to the minimum label and the maximum text. Null texts are treated as empty.
    With no examples, the model predicts a uniform distribution. Other columns are ignored, and training is
    deterministic.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    labels = labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[label_col].cast("long").alias("label"),
    )
    valid_labels_by_doc = labels.where(
        col("label").between(0, settings.classes - 1)
    ).groupBy("doc_id")
    matched_labels = valid_labels_by_doc.agg(F.min("label").alias("label")).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sample = snapshot(
        matched_labels.orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id").limit(
            settings.max_examples
        )
    )
    if not sample.count:
        return settings.untrained()

    examples = (
        lookup(texts, sample, ["doc_id"])
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    num_shards = num_partitions_for(sample.count, settings.shard_examples)
    partitioned = one_to_a_task(
        examples.withColumn("shard", hash_partition_id(num_shards, "doc_id")),
        "shard",
        num_shards,
    )
    shard_models = map_groups(
        partitioned,
        "shard",
        partial(_train_shard, settings),
        "shard int, embeddings binary, output binary",
    )
    return _merge_shard_models(settings, sorted(shard_models.collect()))


def _merge_shard_models(
    settings: ClassifierSettings, parts: list[Row]
) -> SubwordClassifier:
    embeddings = np.hstack(
        [
            np.frombuffer(part.embeddings, np.float32).reshape(settings.buckets, -1)
            for part in parts
        ]
    )
    output = np.vstack(
        [
            np.frombuffer(part.output, np.float32).reshape(-1, settings.classes)
            for part in parts
        ]
    )
    return SubwordClassifier(settings, embeddings, output / len(parts))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _train_shard(settings: ClassifierSettings, shard: pa.Table) -> Columns:
    shard = shard.sort_by("doc_id")
    model = settings.untrained()
    bags = list(settings.bags(to_single_array(shard["text"])))
    labels = shard["label"].to_pylist()
    embeddings = model.embeddings
    output = model.output
    # View each row as a single value, which NumPy copies much faster.
    embedding_rows = embeddings.view(f"V{embeddings[0].nbytes}").ravel()
    for step, example_idx in enumerate(
        np.random.default_rng(settings.seed).permutation(settings.steps) % len(bags)
    ):
        feature_ids, weights = bags[example_idx]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[labels[example_idx]] -= 1
        error *= 1 - step / settings.steps
        # Normalize each layer's update by the squared norms of its factors. The logits then change equally for short
        # and long texts, and never by more than the learning rates, so training cannot diverge.
        embedding_update = (
            output
            @ error
            * (settings.embedding_rate / (weights @ weights * np.vdot(output, output)))
        )
        vectors -= np.dot(weights[:, None], embedding_update[None, :])
        embedding_rows.put(feature_ids, vectors.view(embedding_rows.dtype))
        output -= np.outer(
            hidden, error * (settings.output_rate / (1 + hidden @ hidden))
        )
    return {
        "shard": shard["shard"][:1],
        "embeddings": [embeddings.tobytes()],
        "output": [output.tobytes()],
    }


def _predict_probabilities(
    settings: ClassifierSettings, logits: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return probabilities with shape ``(classes, texts)``. Subword logits are summed once per distinct word."""
    words, bigrams, subwords, offsets = settings.features(texts)
    word_indices = parent_indices(offsets)
    text_indices = parent_indices(words.bounds)
    feature_counts = (
        np.bincount(text_indices, np.diff(offsets)[words.codes] + 1, len(texts))
        + _EVERY_TEXT_COUNT
    )
    logit_sums = [np.zeros(len(texts))]
    for relative_logits in logits[1:] - logits[0]:
        word_logits = (
            np.bincount(word_indices, relative_logits[subwords], len(words.vocabulary))[
                words.codes
            ]
            + relative_logits[bigrams]
        )
        logit_sums.append(
            np.bincount(text_indices, word_logits, len(texts))
            + _EVERY_TEXT_COUNT * float(relative_logits[_EVERY_TEXT])
        )
    return _softmax(np.array(logit_sums) / feature_counts)
