"""Sweep-line implementations of as-of joins, interval joins and sliding windows.

Joining on a key and filtering on time produces a Cartesian product within each key. Instead, both sides are unioned
into one time-ordered sequence per key, and each query row (probe) reads an aggregate of the other rows (events)
before or after it. The cost is that of a sort, and hot keys are split as in ``ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack, when

from wardlake.operators.ordered import (
    WindowMeasure,
    sort_within_keys,
    last_non_null,
    next_non_null,
    running_sum,
)
from wardlake.sources.scratch import Materialized, checkpoint

# Values of the phase column, which orders rows that have the same instant.
BEFORE_PROBES, PROBE, AFTER_PROBES = -1, 0, 1

_SORT_COLUMNS = ("instant", "phase", "id")


def sweep(
    probes: DataFrame | Materialized,
    events: DataFrame,
    keys: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the measures to each probe, computed over the events with the same key.

    Both sides must have the ``keys``, an ``instant`` and a tie-breaking ``id``. Events sort before probes at the same
    instant unless their ``phase`` column overrides this. Columns missing from one side are filled with nulls.
    Passing materialized probes signals that both sides are cheap to re-read.
    """
    probe_df = probes.rows if isinstance(probes, Materialized) else probes
    if "phase" not in events.columns:
        events = events.withColumn("phase", lit(BEFORE_PROBES))
    merged = probe_df.withColumn("phase", lit(PROBE)).unionByName(
        events, allowMissingColumns=True
    )
    timeline = sort_within_keys(
        probes.derive(merged, growth=2) if isinstance(probes, Materialized) else merged,
        keys,
        _SORT_COLUMNS,
    )
    return (
        timeline.scan(**measures)
        .rows.where(col("phase") == PROBE)
        .select(*probe_df.columns, *measures)
    )


def asof_join_backward(
    probes: DataFrame | Materialized, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``found``: the ``payload`` of the last event at or before the probe. Null instants sort first."""
    return sweep(probes, events, keys, found=last_non_null("payload"))


def asof_join_forward(
    probes: DataFrame | Materialized, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``found``: the ``payload`` of the first event strictly after the probe. Ties are broken by smallest id."""
    return sweep(probes, events, keys, found=next_non_null("payload"))


def sliding_window_sums(
    df: DataFrame, keys: Sequence[str], after: Column, through: Column, **values: Column
) -> DataFrame:
    """Compute sliding window sums per key.

    Each row contributes to the rows with the same key whose ``instant`` falls in its ``(after, through]`` interval.
    It is added to the running sums once and subtracted once, so unlike a range frame, the cost does not grow with
    the window width. The ``values`` must be integers or decimals so that subtraction is exact.
    """
    source = checkpoint(df)
    probe = (col("instant"), lit(PROBE), lit(0))
    start_event = (after, lit(AFTER_PROBES), lit(1))
    end_event = (through, lit(AFTER_PROBES), lit(-1))
    stacked = source.rows.select(
        *(name for name in df.columns if name != "instant"),
        stack(lit(3), *probe, *start_event, *end_event).alias(
            "instant", "phase", "sign"
        ),
    )
    sign = col("sign")
    sums = {
        name: running_sum(when(sign > 0, value).when(sign < 0, -value))
        for name, value in values.items()
    }
    summed = (
        sort_within_keys(
            source.derive(stacked, growth=3), keys, [*_SORT_COLUMNS, "sign"]
        )
        .scan(**sums)
        .rows
    )
    return summed.where(sign == 0).drop("phase", "sign")
