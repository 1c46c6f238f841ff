"""Near-duplicate embedding detection with the epsilon grid order join (Böhm et al., 2001).

For unit vectors, a cosine similarity threshold is equivalent to a maximum distance epsilon. The leading principal
components are divided into grid cells of width epsilon, and vectors are sorted by cell. Two intervals of the sorted
sequence are joined by recursive bisection and pruned as soon as their bounding boxes are more than epsilon apart.
Projection never increases distance, so no matches are lost. Spark runs the upper levels of the recursion on bounding
boxes alone, and tasks run the lower levels on pairs of blocks.

Pruning depends on the data: it is effective when a few directions explain most of the variance or the threshold is
high, and ineffective when vectors are spread evenly over many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.functions.columns import coalesce_zero
from wardlake.llm.arrays import to_list_array, flatten_lists, union_components
from wardlake.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    deduplicate_by_id,
    num_partitions_for,
)
from wardlake.llm.linking import min_label_components
from wardlake.operators.joins import lookup, salted_join
from wardlake.operators.ordered import sort_within_keys, row_number
from wardlake.session import shuffle_partitions
from wardlake.sources.scratch import Materialized, snapshot

_FANOUT = 16
_LEAF_ROWS = 512
# Maximum input dimensions for PCA, to bound the covariance matrix. The choice of axes does not affect correctness.
_AXIS_COMPONENTS = 1024
# Keeps rounding errors from affecting pruning. Cosines this close to the threshold are recomputed from raw vectors.
_TOLERANCE = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    threshold: float = 0.9,
    grid_dimensions: int = 8,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a
    vector's direct links. ``component_id`` is the smallest id in each connected component, and ``kept`` flags that
    vector. Identical vectors are deduplicated before the join. A block holds at most ``block_values`` vector elements,
    and a task holds two blocks.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked, nor are two
    vectors of different lengths. Rows with a null id are dropped, and duplicate ids keep the greatest vector. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector_type = (
        "array<float>"
        if vectors.select(vector_col).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        vectors[id_col].cast("long"), vectors[vector_col].cast(vector_type)
    ).toDF("vec_id", "vector")
    rows = deduplicate_by_id(rows, "vec_id")
    is_valid = _all_finite("vector") & exists("vector", lambda x: x != 0)
    rows = rows.withColumn(
        "digest",
        when(is_valid, struct(xxhash64("vector"), xxhash64(reverse("vector")))),
    )
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    points = snapshot(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        ),
        length=F.max(size("vector")),
    )

    epsilon = (2 - 2 * threshold + _TOLERANCE) ** 0.5
    # Each block is replicated once per nearby block, so use the largest blocks that memory and parallelism allow.
    rows_for_parallelism = num_partitions_for(
        points.count, math.isqrt(4 * shuffle_partitions(vectors.sparkSession))
    )
    block_rows = min(
        num_partitions_for(block_values, points.metrics["length"] or 1),
        rows_for_parallelism,
    )
    blocks = _sort_by_grid_cell(
        points, _principal_axes(points, grid_dimensions), epsilon, block_rows
    )
    pairs = _candidate_block_pairs(
        blocks, num_partitions_for(points.count, block_rows), grid_dimensions, epsilon
    )
    block_id = explode(array_distinct(array("a", "b"))).alias("block")
    tile_blocks = pairs.rows.select(struct("a", "b").alias("tile"), block_id)
    tiles = lookup(blocks, pairs.derive(tile_blocks, 2), ["block"])
    join_tile = partial(_join_tile, threshold, epsilon)
    matches = snapshot(
        map_groups(tiles, "tile", join_tile, "node long, root long, links long")
    ).rows

    components = min_label_components(matches.select("node", "root").distinct())
    node_stats = (
        lookup(points.rows.drop("vector"), components, ["node"], "left")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumns(
            {
                "links": coalesce_zero("links") + col("copies") - 1,
                "component": coalesce("component", "node"),
            }
        )
    )
    component = coalesce("component", "vec_id")
    linked = snapshot(node_stats.where("links > 0"))
    return salted_join(
        rows.drop("vector"), linked, ["digest"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        coalesce_zero("links").alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _all_finite(vector: str) -> Column:
    """Return whether a vector is non-null and contains only finite elements."""
    return isnotnull(vector) & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )


def _matrices_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vectors for each length, scaled by powers of two to avoid overflow when squared."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[offsets[rows, None] + np.arange(length)].astype(np.float64)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _leading_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Return the first ``width`` elements of each L2-normalized vector, zero-padding shorter vectors."""
    leading = np.zeros((len(vectors), width))
    for rows, matrix in _matrices_by_dimension(vectors):
        leading[rows, : matrix.shape[1]] = _l2_normalize(matrix)[:, :width]
    return leading


def _principal_axes(points: Materialized, count: int) -> np.ndarray:
    """Return the unit vectors' top ``count`` PCA axes as orthonormal columns, padded with zero columns if needed."""
    width = min(points.metrics["length"] or 1, _AXIS_COMPONENTS)
    partial_sums = map_batches(
        points.rows.select("vector"),
        partial(_compute_moments, width),
        "cell long, value double",
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((width + 1, width))
    moments.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy() / max(
        points.count, 1
    )
    axes = np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))[1][:, ::-1]
    return np.pad(axes, ((0, 0), (0, count)))[:, :count]


def _compute_moments(width: int, batch: pa.RecordBatch) -> Columns:
    leading = _leading_components(batch["vector"], width)
    values = np.vstack([leading.T @ leading, leading.sum(axis=0)]).ravel()
    return {"cell": np.arange(len(values)), "value": values}


def _sort_by_grid_cell(
    points: Materialized, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort points by grid cell, adding projected ``coordinates``, a row number (``place``) and a ``block`` id."""

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = _leading_components(vectors, len(axes)) @ axes
        return to_list_array(
            coordinates.ravel(), np.arange(len(vectors) + 1) * axes.shape[1]
        )

    projected = points.rows.drop("digest").withColumn(
        "coordinates", arrow_udf(project, "array<double>")("vector")
    )
    cell = transform("coordinates", lambda x: floor(x / epsilon))
    projected = projected.withColumns({"grid": lit(0), "cell": cell})
    ordered = (
        sort_within_keys(snapshot(projected), ["grid"], ["cell", "coordinates", "node"])
        .scan(place=row_number())
        .rows
    )
    return snapshot(
        ordered.drop("grid", "cell").withColumn(
            "block", floor((col("place") - 1) / block_rows)
        )
    ).rows


def _candidate_block_pairs(
    blocks: DataFrame, count: int, dimensions: int, epsilon: float
) -> Materialized:
    """Find block pairs ``a <= b`` whose bounding boxes are within epsilon by repeatedly subdividing intervals."""

    def compute_bounding_boxes(
        rows: DataFrame, interval_id: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return rows.groupBy(interval_id.alias("block")).agg(
            array(*(F.min(col(low_col)[axis]) for axis in range(dimensions))).alias(
                "low"
            ),
            array(*(F.max(col(high_col)[axis]) for axis in range(dimensions))).alias(
                "high"
            ),
        )

    def axis_distance(axis: int) -> Column:
        a_low, a_high, b_low, b_high = (
            col(name)[axis] for name in ("a_low", "a_high", "b_low", "b_high")
        )
        return greatest(a_low - b_high, b_low - a_high, lit(0.0))

    leaf_boxes = snapshot(
        compute_bounding_boxes(blocks, col("block"), "coordinates", "coordinates")
    )
    span = _FANOUT
    while span < count:
        span *= _FANOUT
    pairs = leaf_boxes.derive(
        leaf_boxes.rows.where("block = 0").selectExpr("block AS a", "block AS b")
    )
    while span := span // _FANOUT:
        boxes = compute_bounding_boxes(
            leaf_boxes.rows, floor(col("block") / span), "low", "high"
        )
        candidates = pairs.rows
        for side in "ab":
            first_child = col(side) * _FANOUT
            candidates = candidates.withColumn(
                side, explode(sequence(first_child, first_child + _FANOUT - 1))
            )
            candidates = lookup(
                candidates,
                leaf_boxes.derive(boxes.toDF(side, f"{side}_low", f"{side}_high")),
                [side],
            )
        within_epsilon = (
            sum(axis_distance(axis) ** 2 for axis in range(dimensions)) <= epsilon**2
        )
        pairs = snapshot(
            candidates.where(expr("a <= b") & within_epsilon).select("a", "b")
        )
    return pairs


class _Interval(NamedTuple):
    """A range of consecutive points in a tile. ``singles`` holds the unit vectors as float32."""

    rows: np.ndarray
    coordinates: np.ndarray
    vectors: np.ndarray
    units: np.ndarray
    singles: np.ndarray

    def part(self, indexer: slice | np.ndarray) -> _Interval:
        return _Interval(*(column[indexer] for column in self))

    def halves(self) -> tuple[_Interval, _Interval]:
        middle = len(self.rows) // 2
        return self.part(slice(middle)), self.part(slice(middle, None))

    def distance_to(self, other: _Interval) -> float:
        """Return the distance between the bounding boxes, a lower bound on the distance between their points."""
        coords = self.coordinates.T.copy()
        other_coords = other.coordinates.T.copy()
        return np.linalg.norm(
            np.maximum(
                coords.min(1) - other_coords.max(1), other_coords.min(1) - coords.max(1)
            ).clip(0)
        )

    def is_within(self, other: _Interval, distance: float) -> bool:
        """Return whether the triangle inequality proves all pairs across both intervals are within ``distance``."""
        if np.linalg.norm(self.units[0] - other.units[-1]) > distance:
            return False
        centroid = self.units.mean(axis=0)
        return (
            sum(
                np.linalg.norm(side.units - centroid, axis=1).max()
                for side in (self, other)
            )
            < distance
        )


def _candidate_interval_pairs(
    interval: _Interval, other: _Interval, epsilon: float
) -> Iterator[tuple[_Interval, _Interval, bool]]:
    """Yield interval pairs that cover each pair of points once, pruning those provably more than epsilon apart.

    Each interval pair is either leaf-sized or flagged as provably fully linked, as in a large near-duplicate cluster.
    """
    if (
        not len(interval.rows)
        or not len(other.rows)
        or interval.distance_to(other) > epsilon
    ):
        return
    if interval.is_within(other, epsilon - 2 * _TOLERANCE**0.5):
        yield interval, other, True
    elif max(len(interval.rows), len(other.rows)) <= _LEAF_ROWS:
        yield interval, other, False
    elif interval is other:
        left, right = interval.halves()
        for pair in ((left, left), (left, right), (right, right)):
            yield from _candidate_interval_pairs(*pair, epsilon)
    else:
        longer, shorter = (
            (interval, other)
            if len(interval.rows) > len(other.rows)
            else (other, interval)
        )
        for half in longer.halves():
            yield from _candidate_interval_pairs(half, shorter, epsilon)


def _links(
    interval: _Interval, other: _Interval, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose cosine similarity is at least ``threshold``.

    The float32 prefilter allows for worst-case rounding error, so it only drops points that have no matches.
    """
    margin = (interval.singles.shape[1] + 4) * 2.0**-23
    is_self_join = interval is other
    interval = interval.part(
        (interval.singles @ other.singles.T).max(axis=1) >= threshold - margin
    )
    cosines = interval.units @ other.units.T
    a, b = np.divmod(np.flatnonzero(cosines >= threshold - _TOLERANCE), len(other.rows))
    is_linked = cosines[a, b] >= threshold + _TOLERANCE
    x = interval.vectors[a[~is_linked]]
    y = other.vectors[b[~is_linked]]
    is_linked[~is_linked] = (x * y).sum(1) / np.sqrt(
        (x * x).sum(1) * (y * y).sum(1)
    ) >= threshold
    if is_self_join:
        is_linked &= interval.rows[a] < other.rows[b]
    return interval.rows[a[is_linked]], other.rows[b[is_linked]]


def _join_tile(threshold: float, epsilon: float, tile: pa.Table) -> Columns:
    """Run the similarity join on one tile and return each linked point's link count and component root."""
    tile = tile.sort_by("place")
    nodes, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    coordinates = flatten_lists(tile["coordinates"])[0].reshape(len(tile), -1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, vectors in _matrices_by_dimension(tile["vector"]):
        unit_vectors = _l2_normalize(vectors)
        is_left = blocks[rows] == blocks[0]
        points = _Interval(
            rows,
            coordinates[rows],
            vectors,
            unit_vectors,
            unit_vectors.astype(np.float32),
        )
        sides = (
            (points, points)
            if blocks[0] == blocks[-1]
            else (points.part(is_left), points.part(~is_left))
        )
        for left, right, all_linked in _candidate_interval_pairs(*sides, epsilon):
            if all_linked:
                link_counts[left.rows] += copy_counts[right.rows].sum()
                link_counts[right.rows] += (
                    -copy_counts[left.rows]
                    if left is right
                    else copy_counts[left.rows].sum()
                )
                a = np.concatenate([left.rows, right.rows])
                b = np.full_like(a, a[0])
            else:
                a, b = _links(left, right, threshold)
                np.add.at(link_counts, a, copy_counts[b])
                np.add.at(link_counts, b, copy_counts[a])
            if len(a):
                roots = union_components(roots, a, b)
    return {
        "node": nodes[link_counts > 0],
        "root": nodes[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }
