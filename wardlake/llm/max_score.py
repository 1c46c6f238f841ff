"""Exact top-k search using MaxScore (Turtle and Flood, 1995).

Documents and queries map terms to integer weights and are scored by inner product. This supports quantized BM25 and
learned sparse impacts, as well as dense vectors with dimensions as terms. Weights may be negative.

Each term has a known upper bound on its score contribution. The lowest-bound terms that together cannot reach the
current k-th best score are *non-essential*: a document cannot enter the top k on those terms alone. Only the essential
posting lists are traversed, and the rest are probed for the remaining candidates. These steps are vectorized across
queries, each with its own term split and threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import nsmallest
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from wardlake.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from wardlake.llm.frames import (
    Columns,
    map_cogroups,
    deduplicate_by_id,
    one_to_a_task,
    hash_partition_id,
    num_partitions_for,
)
from wardlake.operators.ranking import top_n_per_key
from wardlake.session import shuffle_partitions
from wardlake.sources.scratch import Materialized, snapshot

# By the Cauchy-Schwarz inequality, a score stays below this limit if the product of the two vectors' norms does.
_SCORE_LIMIT = 1 << 62

# Search each shard in segments of increasing size, so that a small first segment sets a threshold for the rest.
_FIRST_SEGMENT, _GROWTH = 64, 4
# Limit on the number of scores or postings held in memory at once.
_MAX_CELLS = 1 << 19
# Posting lists that cover at least this fraction of a segment's documents are traversed as dense matrix rows.
_DENSITY_THRESHOLD = 0.25


def quantize_vector(vector: Column, scale: int = 1024) -> Column:
    """Quantize a vector to a map of dimension to ``floor(scale * x)``, or null if any result is null or non-finite.

    The quantized values are stored as doubles, which loses no precision and allows values beyond the 64-bit range.
    """

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)

    is_finite = forall(vector, lambda x: F.abs(x.cast("double") * scale) < float("inf"))
    entries = transform(
        vector,
        lambda x, dimension: struct(dimension, safe_floor(x.cast("double") * scale)),
    )
    return when(is_finite, map_from_entries(entries))


def top_k_matches(
    documents: DataFrame,
    queries: DataFrame,
    id_col: str = "id",
    weights_col: str = "weights",
    *,
    k: int = 10,
    skip_own_id: bool = False,
    shard_postings: int = 1 << 21,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id, rank, doc_id, score``, breaking ties by smallest id.

    Both inputs have an id and a map from integer terms to integer weights. Every document is a candidate, including
    those that share no terms with the query and score 0. If there are fewer than ``k``, all are returned.
    ``skip_own_id`` excludes the document with the same id as the query. Documents are split into shards of up to about
    ``shard_postings`` postings, and queries into blocks of up to about ``block_postings``. Each block is searched
    against every shard, and the per-shard results are merged.

    Null weights are treated as 0, and rows with a null id or map are dropped. Weights may have any magnitude, using
    doubles if necessary; a pair is omitted only if its own score overflows 64 bits. Rows are deduplicated by id,
    keeping the greatest. Other columns are ignored, and the result is empty if either input is empty.
    """
    corpus, query_set = (
        _prepare_postings(df, id_col, weights_col) for df in (documents, queries)
    )
    num_tasks = shuffle_partitions(documents.sparkSession)
    num_blocks = num_partitions_for(query_set.metrics["postings"], block_postings)
    num_shards = max(
        num_partitions_for(corpus.metrics["postings"], shard_postings),
        num_tasks // num_blocks,
    )
    shard_id = hash_partition_id(num_shards, "id")
    block_start = hash_partition_id(num_blocks, "id").cast("long") * num_shards
    doc_tiles_df = corpus.rows.withColumn(
        "tile",
        explode(sequence(shard_id, lit(num_blocks * num_shards - 1), lit(num_shards))),
    )
    query_tiles_df = query_set.rows.withColumn(
        "tile", explode(sequence(block_start, block_start + num_shards - 1))
    )
    # A tile's cost is the product of its document and query sizes, so Spark must not size these tasks by bytes.
    task_id = (col("tile") % num_tasks).cast("int")
    partitioned_dfs = (
        one_to_a_task(df.withColumn("task", task_id), "task", num_tasks)
        for df in (doc_tiles_df, query_tiles_df)
    )
    search = partial(_search_shard, k, skip_own_id)
    hits_df = map_cogroups(
        *partitioned_dfs,
        ["task", "tile"],
        search,
        "query_id long, doc_id long, score long",
    )
    top_k_df = top_n_per_key(hits_df, ["query_id"], [desc("score"), "doc_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "doc_id", "score")


def _prepare_postings(df: DataFrame, id_col: str, weights_col: str) -> Materialized:
    input_type = df.select(df[weights_col]).schema[0].dataType.valueType
    weight_type = "double" if isinstance(input_type, DoubleType | FloatType) else "long"
    weights = map_filter(
        df[weights_col].cast(f"map<long, {weight_type}>"), lambda _, weight: weight != 0
    )
    df = df.select(df[id_col].cast("long").alias("id"), weights.alias("weights"))
    df = df.select(
        "id", map_keys("weights").alias("terms"), map_values("weights").alias("weights")
    )
    norm = sqrt(
        aggregate("weights", lit(0.0), lambda acc, weight: acc + F.pow(weight, 2))
    )
    valid_df = (
        deduplicate_by_id(df, "id").where("terms IS NOT NULL").withColumn("norm", norm)
    )
    return snapshot(valid_df, postings=F.sum(size("terms") + 1))


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, document ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def part(self, selection: np.ndarray) -> Hits:
        return Hits(*(column[selection] for column in self))


_NO_HITS = Hits(*np.zeros((3, 0), np.int64))


class _QueryTerms(NamedTuple):
    """Query terms sorted by query, then by score upper bound. ``ceilings`` holds each query's cumulative bounds."""

    queries: np.ndarray
    lists: np.ndarray
    weights: np.ndarray
    ceilings: np.ndarray

    def part(self, selection: slice | np.ndarray) -> _QueryTerms:
        return _QueryTerms(*(column[selection] for column in self))


class Segment:
    """An inverted index over a subset of documents, with sorted postings, weights and min/max weights per term."""

    def __init__(self, documents: pa.Table):
        self.ids = documents["id"].to_numpy()
        terms, offsets = flatten_lists(documents["terms"])
        order = np.argsort(terms, kind="stable")
        self._documents = parent_indices(offsets)[order]
        self._weights = flatten_lists(documents["weights"])[0][order]
        list_offsets = run_offsets(terms[order])
        self._starts = list_offsets[:-1]
        self._lengths = np.diff(list_offsets)
        list_indices = parent_indices(list_offsets)
        self._terms, self._keys = (
            terms[order[self._starts]],
            list_indices * len(self.ids) + self._documents,
        )
        self._lowest = np.minimum.reduceat(self._weights, self._starts)
        self._highest = np.maximum.reduceat(self._weights, self._starts)

        self._is_dense = self._lengths >= _DENSITY_THRESHOLD * len(self.ids)
        self._rows, dense_mask = (
            np.cumsum(self._is_dense) - 1,
            self._is_dense[list_indices],
        )
        self._matrix = np.zeros((self._is_dense.sum(), len(self.ids)))
        self._matrix[
            self._rows[list_indices[dense_mask]], self._documents[dense_mask]
        ] = self._weights[dense_mask]
        self._heaviest = np.abs(self._matrix).max(initial=0)
        self.cells_per_query = max(self._matrix.shape)
        self.postings_read = 0

    def competitive(self, queries: pa.Table, thresholds: np.ndarray) -> Hits:
        """Return the documents that score at or above each query's threshold."""
        terms = self._terms_by_bound(queries)
        # A probe costs far more than a traversal step. Keep the non-essential terms' combined bound below a quarter of
        # the threshold, so that only documents that reach the remainder on essential terms are probed.
        is_essential = (
            _running_sums(
                terms.ceilings >= thresholds[terms.queries] // 4, terms.queries
            )
            > 0
        )
        return self._probe(
            terms.part(~is_essential),
            self._traverse(terms.part(is_essential), len(queries)),
            thresholds,
        )

    def _terms_by_bound(self, queries: pa.Table) -> _QueryTerms:
        """Return the query terms indexed in this segment, sorted by query and upper bound.

        Once a cumulative bound exceeds every possible score, subsequent ones may have overflowed.
        """
        (terms, offsets), (weights, _) = flatten_lists(queries["terms"]), flatten_lists(
            queries["weights"]
        )
        list_indices = np.searchsorted(self._terms, terms)
        is_indexed = list_indices < np.searchsorted(self._terms, terms, "right")
        query_indices = parent_indices(offsets)[is_indexed]
        list_indices = list_indices[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            weights * self._lowest[list_indices], weights * self._highest[list_indices]
        ).clip(0)
        order = np.lexsort((upper_bounds, query_indices))
        return _QueryTerms(
            query_indices,
            list_indices[order],
            weights[order],
            _running_sums(upper_bounds[order], query_indices),
        )

    def _traverse(self, terms: _QueryTerms, queries: int) -> np.ndarray:
        """Traverse the terms' full posting lists and return a query-by-document matrix of partial scores."""
        self.postings_read += int(self._lengths[terms.lists].sum())
        # Doubles represent integers exactly up to 2^53. Use only integer arithmetic for queries that may approach that.
        is_exact = (
            np.bincount(terms.queries, np.abs(terms.weights), queries) * self._heaviest
            < 2.0**52
        )
        in_matrix = self._is_dense[terms.lists] & is_exact[terms.queries]
        dense = terms.part(in_matrix)
        sparse = terms.part(~in_matrix)
        query_matrix = np.zeros((queries, len(self._matrix)))
        query_matrix[dense.queries, self._rows[dense.lists]] = dense.weights
        scores = (query_matrix @ self._matrix).astype(np.int64)
        for chunk in map(
            sparse.part, chunk_slices(self._lengths[sparse.lists], _MAX_CELLS)
        ):
            lengths = self._lengths[chunk.lists]
            postings = concat_ranges(self._starts[chunk.lists], lengths)
            flat_indices = (
                np.repeat(chunk.queries * len(self.ids), lengths)
                + self._documents[postings]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(chunk.weights, lengths) * self._weights[postings],
            )
        return scores

    def _probe(
        self, terms: _QueryTerms, partial_scores: np.ndarray, thresholds: np.ndarray
    ) -> Hits:
        """Add terms to ``partial_scores``, highest bound first, pruning documents that cannot reach the threshold."""
        offsets = np.searchsorted(terms.queries, np.arange(len(thresholds) + 1))
        cumulative_bounds = np.append(0, terms.ceilings)

        def min_required_scores(queries: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return thresholds[queries] - cumulative_bounds[ends] * (
                ends > offsets[queries]
            )

        flat_indices = np.flatnonzero(
            partial_scores
            >= min_required_scores(np.arange(len(thresholds)), offsets[1:])[:, None]
        )
        candidates = Hits(
            *np.divmod(flat_indices, len(self.ids)),
            partial_scores.ravel()[flat_indices],
        )
        finished = []
        ends = offsets[candidates.queries + 1]
        while len(ends):
            has_more_terms = ends > offsets[candidates.queries]
            finished.append(candidates.part(~has_more_terms))
            (queries, documents, scores), ends = (
                candidates.part(has_more_terms),
                ends[has_more_terms] - 1,
            )
            keys = terms.lists[ends] * len(self.ids) + documents
            postings = self._keys[:-1].searchsorted(keys)
            scores += (
                terms.weights[ends]
                * self._weights[postings]
                * (self._keys[postings] == keys)
            )
            self.postings_read += len(postings)
            is_competitive = scores >= min_required_scores(queries, ends)
            candidates, ends = (
                Hits(queries, documents, scores).part(is_competitive),
                ends[is_competitive],
            )
        queries, documents, scores = _concat_hits(*finished)
        return Hits(queries, self.ids[documents], scores)


def _running_sums(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum of ``values`` within each run of equal ``queries``."""
    prefix_sums = lengths_to_offsets(values)
    offsets = run_offsets(queries)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _concat_hits(*parts: Hits) -> Hits:
    return Hits(*map(np.concatenate, zip(_NO_HITS, *parts)))


def _top_k_hits(
    k: int, skip_own_id: bool, segments: list[Segment], queries: pa.Table
) -> Hits:
    """Return the top ``k`` hits per query across all segments.

    Segments are ordered by id, so a later document must strictly exceed the k-th best score.
    """
    top_hits = _NO_HITS
    thresholds = np.full(len(queries), -_SCORE_LIMIT)
    for segment in segments:
        hits = _concat_hits(top_hits, segment.competitive(queries, thresholds))
        if skip_own_id:
            hits = hits.part(hits.ids != queries["id"].to_numpy()[hits.queries])
        hits = hits.part(np.lexsort((hits.ids, -hits.scores, hits.queries)))
        ranks = _running_sums(np.ones_like(hits.ids), hits.queries)
        top_hits = hits.part(ranks <= k)
        kth_hits = hits.part(ranks == k)
        thresholds[kth_hits.queries] = kth_hits.scores + 1
    return top_hits


def _search_shard(
    k: int, skip_own_id: bool, documents: pa.Table, queries: pa.Table
) -> Columns:
    """Return the top hits among pairs that are safe to score in int64, plus the top hits among the remaining pairs."""
    max_doc_norm, max_query_norm = (
        float(table["norm"].to_numpy().max(initial=1)) for table in (documents, queries)
    )
    norm_limit = (
        np.inf if max_doc_norm * max_query_norm < _SCORE_LIMIT else _SCORE_LIMIT**0.5
    )
    doc_may_overflow, query_may_overflow = (
        table["norm"].to_numpy() >= norm_limit for table in (documents, queries)
    )
    safe_queries = queries.filter(~query_may_overflow)
    hits = _concat_hits(
        _search_index(
            k,
            skip_own_id,
            _cast_weights_to_int64(documents.filter(~doc_may_overflow)),
            _cast_weights_to_int64(safe_queries),
        ),
        _search_arbitrary_precision(
            k, skip_own_id, documents.filter(doc_may_overflow), safe_queries
        ),
        _search_arbitrary_precision(
            k, skip_own_id, documents, queries.filter(query_may_overflow)
        ),
    )
    return {"query_id": hits.queries, "doc_id": hits.ids, "score": hits.scores}


def _cast_weights_to_int64(table: pa.Table) -> pa.Table:
    weights = table["weights"].cast(pa.list_(pa.int64()), safe=False)
    return pa.table({"id": table["id"], "terms": table["terms"], "weights": weights})


def _search_arbitrary_precision(
    k: int, skip_own_id: bool, documents: pa.Table, queries: pa.Table
) -> Hits:
    """Return the top hits keyed by query id, scoring every pair with arbitrary-precision integers to avoid overflow."""
    if not len(documents) or not len(queries):
        return _NO_HITS

    def iter_vectors(table: pa.Table) -> Iterator[tuple[int, dict[int, int]]]:
        for batch in table.to_batches(1024):
            yield from (
                (row["id"], dict(zip(row["terms"], map(int, row["weights"]))))
                for row in batch.to_pylist()
            )

    corpus = dict(iter_vectors(documents))
    top_hits = []
    for query_id, query in iter_vectors(queries):
        scores = (
            (
                sum(weight * document.get(term, 0) for term, weight in query.items()),
                doc_id,
            )
            for doc_id, document in corpus.items()
            if not (skip_own_id and doc_id == query_id)
        )
        candidates = (
            (-score, doc_id)
            for score, doc_id in scores
            if -(1 << 63) <= score < 1 << 63
        )
        top_hits += [
            (query_id, doc_id, -negated_score)
            for negated_score, doc_id in nsmallest(k, candidates)
        ]
    return Hits(*np.array(top_hits, np.int64).reshape(-1, 3).T)


def _search_index(
    k: int, skip_own_id: bool, documents: pa.Table, queries: pa.Table
) -> Hits:
    """Return the top hits keyed by query id, using MaxScore."""
    documents, offsets = documents.sort_by("id"), [0]
    while offsets[-1] < len(documents):
        offsets.append(max(offsets[-1] * _GROWTH, _FIRST_SEGMENT, k + 1))
    segments = [Segment(documents[start:end]) for start, end in pairwise(offsets)]
    batch_size = num_partitions_for(
        _MAX_CELLS, max((segment.cells_per_query for segment in segments), default=1)
    )
    batch_results = []
    for batch_start in range(0, len(queries), batch_size):
        hits = _top_k_hits(
            k, skip_own_id, segments, queries[batch_start : batch_start + batch_size]
        )
        batch_results.append(hits._replace(queries=hits.queries + batch_start))
    all_hits = _concat_hits(*batch_results)
    return all_hits._replace(queries=queries["id"].to_numpy()[all_hits.queries])
