"""Near-duplicate text detection with bottom-k MinHash (Broder, 1997).

A single hash function maps a document's shingles to integers, and the k smallest form its sketch. An inverted index
on those hashes generates candidate pairs, the sketch of each pair's union estimates its similarity, and documents
connected by the estimates are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    union_components,
    combine_hashes,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
)
from wardlake.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
)
from wardlake.llm.linking import link_within_groups
from wardlake.operators.joins import lookup, salted_join
from wardlake.sources.scratch import Materialized, snapshot

# When sizing blocks, a document counts as one extra row per this many bytes of text.
_ROW_BYTES = 4096
# Incidence matrix cells held in memory at a time, and pairs compared between component merges.
_MATRIX_CELLS = 1 << 22
_PAIR_BATCH_SIZE = 4096


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id, kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets (``shingle_words`` consecutive words per shingle) is at least ``threshold``. ``component_id`` is
    the smallest id in each connected component, and ``kept`` flags that document. There are no false positives. The
    estimate misses a pair exactly at the threshold with probability at most ``miss_rate``, and more similar pairs far
    less often. ``block_rows`` only affects task size.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles and forms
    its own component. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    texts = deduplicate_by_id(select_id_and_text(docs, id_col, text_col), "doc_id")
    schema = (
        "node long, weight long, n_shingles long, digest binary, sketch array<long>"
    )
    sketched = snapshot(
        map_batches(
            texts, partial(_sketch_batch, shingle_words, sketch_size), schema, "text"
        )
    ).rows
    exact_duplicates = _find_exact_duplicates(sketched)
    sketches = lookup(sketched, exact_duplicates, ["node"], "left_anti").selectExpr(
        "node", "sketch AS payload"
    )

    quorum = min_sketch_overlap(sketch_size, threshold, miss_rate)
    by_estimate = partial(_link_by_estimate, sketch_size, quorum)
    clusters = link_within_groups(
        _build_postings(sketches, sketch_size, quorum),
        sketches,
        by_estimate,
        block_rows,
    )

    candidates = lookup(sketched, clusters, ["node"]).selectExpr(
        "component AS group", "node", "weight"
    )
    by_jaccard = partial(
        _link_by_jaccard, shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    components = link_within_groups(
        candidates, texts.toDF("node", "payload"), by_jaccard, block_rows
    )

    members = lookup(sketched, exact_duplicates, ["node"], "left")
    members = members.select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("original", "node").alias("node"),
    )
    component = coalesce("component", "node")
    return salted_join(
        members, components, ["node"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def min_sketch_overlap(sketch_size: int, threshold: float, miss_rate: float) -> int:
    """Return the union-sketch overlap that two sets at the threshold reach, except with probability ``miss_rate``."""
    cdf = 0.0
    for overlap in range(int(threshold * sketch_size)):
        cdf += (
            math.comb(sketch_size, overlap)
            * threshold**overlap
            * (1 - threshold) ** (sketch_size - overlap)
        )
        if cdf > miss_rate:
            return max(overlap, 1)
    return max(int(threshold * sketch_size), 1)


def _find_exact_duplicates(sketched: DataFrame) -> Materialized:
    """Return ``node, original`` for documents with the same shingle set as a lower id. These can skip the search."""
    digests = sketched.where("n_shingles > 0").select("node", "digest")
    duplicates = (
        digests.groupBy("digest")
        .agg(F.min("node").alias("original"), count("*").alias("size"))
        .where("size > 1")
    )
    members = salted_join(digests, snapshot(duplicates), ["digest"], spread_by=["node"])
    return snapshot(members.where("node != original").select("node", "original"))


def _build_postings(sketches: DataFrame, sketch_size: int, quorum: int) -> DataFrame:
    """Build the inverted index as ``group, node, weight`` rows.

    Uses prefix filtering: two sketches with ``quorum`` hashes in common still share a posting list after each drops
    its ``quorum - 1`` most frequent hashes. This prevents boilerplate from producing long posting lists. Hashes that
    occur in exactly the same documents are merged into one list.
    """
    min_overlap = (
        ceil(size("payload") * quorum / sketch_size).cast("int").alias("needed")
    )
    hashes = sketches.select("node", min_overlap, "payload").select(
        "node", "needed", explode("payload").alias("value")
    )
    hash_stats = hashes.groupBy("value").agg(
        count("*").alias("length"), bit_xor(xxhash64("node")).alias("group")
    )
    shared_hashes = salted_join(
        hashes, snapshot(hash_stats.where("length > 1")), ["value"], spread_by=["node"]
    )
    rarest_first = sort_array(collect_list(struct("length", "group")))["group"].alias(
        "groups"
    )
    prefix = array_distinct(
        F.slice("groups", 1, greatest(size("groups") - col("needed") + 1, lit(0)))
    )
    by_document = shared_hashes.groupBy("node", "needed").agg(rarest_first)
    return snapshot(
        by_document.select(
            explode(prefix).alias("group"), "node", lit(1).alias("weight")
        )
    ).rows


def _shingle_layout(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word values zero-padded after each text, shingle start indices, and per-text shingle offsets."""
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(values) + (width - 1) * len(word_counts), values.dtype)
    padded[concat_ranges(starts, word_counts)] = values
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        padded,
        concat_ranges(starts, shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _sketch_batch(width: int, sketch_size: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(batch["text"]))
    padded, starts, offsets = _shingle_layout(
        words.hashes()[words.codes], words.bounds, width
    )
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, padded[shift:][starts])
    shingle_sets = [
        _unique_values(hashes[start:end].view(np.int64))
        for start, end in pairwise(offsets.tolist())
    ]
    sizes = np.array([len(values) for values in shingle_sets])
    bottom_k = np.concatenate([values[:sketch_size] for values in shingle_sets])
    return {
        "node": batch["doc_id"],
        "weight": 1
        + pc.binary_length(batch["text"]).fill_null(0).to_numpy() // _ROW_BYTES,
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(values) for values in shingle_sets],
        "sketch": to_list_array(
            bottom_k, lengths_to_offsets(np.minimum(sizes, sketch_size))
        ),
    }


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def _count_overlaps(
    values: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size for each pair of different sets, and a mask of values found in multiple sets."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    rows = set_ids[is_shared]
    overlaps = np.zeros((num_sets, num_sets), np.int32)
    num_shared = int((counts > 1).sum())
    step = _MATRIX_CELLS // num_sets + 1
    for start in range(0, num_shared, step):
        in_chunk = (columns >= start) & (columns < start + step)
        incidence = np.zeros((num_sets, min(step, num_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps, is_shared


def _row_slices(num_rows: int) -> list[slice]:
    """Split a tile's pair matrix into row batches, so pairs connected by earlier batches can be skipped."""
    step = _PAIR_BATCH_SIZE // num_rows + 1
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def _unconnected_pairs(
    is_candidate: np.ndarray, row_slice: slice, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.nonzero(is_candidate & (roots[row_slice, None] != roots))
    a += row_slice.start
    return a[a < b], b[a < b]


def _link_by_estimate(
    sketch_size: int, quorum: int, sketches: pa.Array, roots: np.ndarray
) -> np.ndarray:
    """Link pairs of sketches that share at least ``quorum / sketch_size`` of their union's bottom-k hashes."""
    hashes, offsets = flatten_lists(sketches)
    sizes = np.diff(offsets)
    sketch_ids = parent_indices(offsets)
    overlaps, is_shared = _count_overlaps(hashes, sketch_ids, len(sizes))
    value_mask = np.arange(sketch_size) < sizes[:, None]
    pad_value = np.iinfo(np.int64).max
    matrix = np.full(value_mask.shape, pad_value)
    shared_mask = np.zeros(value_mask.shape, bool)
    matrix[value_mask], shared_mask[value_mask] = hashes, is_shared
    # Hashes unique to one sketch take up slots in the union sketch before the required overlap can be reached.
    num_unshared = np.where(
        sizes == sketch_size,
        (~shared_mask & (shared_mask.cumsum(1) < quorum)).sum(1),
        0,
    )

    for row_slice in _row_slices(len(sizes)):
        if not roots.any():
            break
        has_min_overlap = overlaps[row_slice] * sketch_size >= quorum * np.maximum(
            sizes[row_slice, None], sizes
        )
        a, b = _unconnected_pairs(
            has_min_overlap
            & (num_unshared[row_slice, None] + num_unshared <= sketch_size - quorum),
            row_slice,
            roots,
        )
        merged = np.sort(np.hstack([matrix[a], matrix[b]]), axis=1)
        is_valid = merged != pad_value
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_bottom_k = is_valid & ((~is_duplicate).cumsum(1) <= sketch_size)
        is_similar = (in_bottom_k & is_duplicate).sum(1) * sketch_size >= quorum * (
            in_bottom_k & ~is_duplicate
        ).sum(1)
        roots = union_components(roots, a[is_similar], b[is_similar])
    return roots


def _link_by_jaccard(
    width: int, threshold: Fraction, texts: pa.Array, roots: np.ndarray
) -> np.ndarray:
    """Link texts by exact Jaccard similarity. Shingle ids are built from word codes to avoid hash collisions."""
    words = split_words(pc.ascii_lower(texts))
    padded, starts, offsets = _shingle_layout(words.codes + 1, words.bounds, width)
    base = len(words.vocabulary) + 1
    shingles = np.zeros(len(starts), np.int64)
    for shift in range(width):
        if (int(shingles.max()) + 1) * base * len(texts) >= 1 << 63:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles = shingles * base + padded[shift:][starts]
    shingles, text_ids = np.divmod(
        _unique_values(shingles * len(texts) + parent_indices(offsets)), len(texts)
    )
    sizes, (overlaps, _) = np.bincount(text_ids), _count_overlaps(
        shingles, text_ids, len(texts)
    )

    for row_slice in _row_slices(len(texts)):
        overlap = overlaps[row_slice].astype(np.int64)
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[row_slice, None] + sizes - overlap) * threshold.numerator
        )
        roots = union_components(
            roots, *_unconnected_pairs(is_similar, row_slice, roots)
        )
    return roots
