"""Skew-tolerant window functions that split hot keys across tasks.

``Window.partitionBy("patient_id")`` sends all of a patient's rows to one task, and a placeholder id can account for
a third of a table. This module detects hot keys by sampling and splits each into slices of consecutive rows. Window
functions run within each slice, and one summary row per slice carries its state to the other slices. Slice
boundaries are sampled from the data rather than fixed to calendar periods, so a burst of rows at a single timestamp
is split too. The boundaries affect partition balance, never the result.

    timeline = sort_within_keys(events, ["patient_id"], ["event_time", "event_id"])
    timeline.scan(number=row_number(), last_time=lag("event_time")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    named_struct,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardlake.functions.columns import ColumnOrName, coalesce_zero
from wardlake.session import min_split_rows, shuffle_partitions
from wardlake.sources.scratch import Materialized, checkpoint

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    ``own`` is evaluated over the rows of one slice. ``summary`` aggregates those rows, whose sort key is in the
    ``_place`` column. ``carried`` is evaluated over the summaries of a key's slices. ``combine`` merges a row's
    slice-local result with its carried result.
    """

    own: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def row_number() -> WindowMeasure:
    """Number the rows within each key, starting at 1."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row, or 0 if all values so far are null."""
    return WindowMeasure(
        own=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carried: coalesce_zero(local) + coalesce_zero(carried),
    )


def total(value: ColumnOrName) -> WindowMeasure:
    """Compute the sum over all rows of the key."""
    return WindowMeasure(
        own=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum over all preceding rows."""
    return WindowMeasure(
        own=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=F.max(value),
        carried=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


def lag(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the previous row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the next row."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: ColumnOrName,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = named_struct(lit("value"), value)
    return WindowMeasure(
        own=lambda window: offset_fn(wrapped).over(window),
        summary=boundary_agg(wrapped, "_place"),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        own=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=max_by(value, when(isnotnull(value), col("_place"))),
        carried=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def next_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the first non-null value after the current row."""
    return WindowMeasure(
        own=lambda window: _lead_ignoring_nulls(value).over(window),
        summary=min_by(value, when(isnotnull(value), col("_place"))),
        carried=lambda summary, window: _lead_ignoring_nulls(summary).over(window),
    )


def _lead_ignoring_nulls(value: ColumnOrName) -> Column:
    """Call SQL ``lead`` with nulls ignored.

    ``F.lead`` lacks this option, and ``F.first`` over all following rows takes quadratic time.
    """
    return call_function("lead", value, lit(1), lit(None), lit(True))


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Successive scans share one shuffle and one sort."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_hot", "_slice") if self.sliced else self._rows

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter the rows. Later scans see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **measures: WindowMeasure) -> OrderedRows:
        """Add one column per measure."""
        df, partition_cols = self._rows, list(self._keys)
        if self.sliced:
            # Safe to broadcast: one row per hot key slice, and only a few slices per shuffle partition.
            df = df.join(broadcast(self._carries(measures)), ["_hot", "_slice"], "left")
            partition_cols += ["_hot", "_slice"]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        measure_cols = []
        for name, measure in measures.items():
            carried = col(f"_carried_{name}") if self.sliced else lit(None)
            measure_cols.append(
                measure.combine(measure.own(window), carried).alias(name)
            )
        return replace(self, _rows=df.select(*self._rows.columns, *measure_cols))

    def _carries(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from the key's other slices."""
        summaries = (measure.summary.alias(name) for name, measure in measures.items())
        window = Window.partitionBy("_hot").orderBy("_slice")
        carried = (
            measure.carried(col(name), window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        )
        hot_rows = self._rows.where("_hot IS NOT NULL").withColumn(
            "_place", struct(*self._order)
        )
        return (
            hot_rows.groupBy("_hot", "_slice")
            .agg(*summaries)
            .select("_hot", "_slice", *carried)
        )


def sort_within_keys(
    df: DataFrame | Materialized, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Order the rows of each key by ``order_by``, ascending with nulls first.

    The ``order_by`` columns must uniquely identify a row within its key. The input is read up to three times, so it
    is checkpointed unless already materialized.
    """
    source = df if isinstance(df, Materialized) else checkpoint(df)
    spark = source.rows.sparkSession
    key = struct(*keys)
    sort_key = struct(*order_by)
    slice_size = max(
        min_split_rows(spark),
        source.count // (_SLICES_PER_TASK * shuffle_partitions(spark)),
    )
    boundaries = (
        _sample_slice_boundaries(source.rows, key, sort_key, slice_size)
        if source.count > slice_size
        else None
    )
    if boundaries is None or not boundaries.count:
        return OrderedRows(source.rows, keys, order_by, sliced=False)

    # There is one boundary per slice, so the broadcast size is bounded by the number of shuffle partitions.
    sliced = source.rows.join(
        broadcast(boundaries.rows), key == col("_key"), "left"
    ).withColumn("_slice", lit(0))
    # Binary search, one bit at a time, for the number of boundaries at or before each row.
    for bit in reversed(range(boundaries.metrics["most"].bit_length())):
        candidate_slice = col("_slice") + 2**bit
        boundary_reached = try_element_at("_cuts", candidate_slice) <= sort_key
        sliced = sliced.withColumn(
            "_slice", when(boundary_reached, candidate_slice).otherwise(col("_slice"))
        )
    return OrderedRows(sliced.drop("_key", "_cuts"), keys, order_by, sliced=True)


def _sample_slice_boundaries(
    df: DataFrame, key: Column, sort_key: Column, slice_size: int
) -> Materialized:
    """Return an id (``_hot``) and the slice start boundaries for each key with more than about ``slice_size`` rows.

    A fixed number of rows is sampled per slice, so the sample size scales with the number of shuffle partitions
    rather than with data volume.
    """
    stride = min(slice_size, _SAMPLES_PER_SLICE)
    boundaries = (
        df.sample(stride / slice_size, seed=0)
        .select(key.alias("_key"), sort_key.alias("_place"))
        .withColumn(
            "_number", F.row_number().over(Window.partitionBy("_key").orderBy("_place"))
        )
        .where(col("_number") % stride == 0)
        .groupBy("_key")
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .withColumn("_hot", monotonically_increasing_id())
    )
    return checkpoint(boundaries, most=F.max(size("_cuts")))
