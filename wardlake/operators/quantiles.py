"""Exact quantiles that, unlike Spark's ``percentile``, avoid holding all of a group's distinct values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardlake.operators.ordered import sort_within_keys, running_sum, total


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, to be aggregated with ``nearest_rank`` and ``percentile``.

    ``frequency`` is the number of rows with that value, ``through`` the cumulative frequency, and ``n`` the group size.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency")
    )
    return (
        sort_within_keys(histogram, keys, ["value"])
        .scan(through=running_sum("frequency"), n=total("frequency"))
        .rows
    )


def nearest_rank(percent: int) -> Column:
    """Return the value at rank ``ceil(percent * n / 100)`` in ascending order."""
    return _value_at_rank(col("n") * percent)


def percentile(percent: int) -> Column:
    """Return the value at rank ``1 + percent / 100 * (n - 1)``, interpolating linearly between adjacent ranks."""
    scaled_rank = (col("n") - 1) * percent + 100
    lower = _value_at_rank(scaled_rank - 99)
    upper = _value_at_rank(scaled_rank)
    return lower + (upper - lower) * F.max(scaled_rank % 100) / 100


def _value_at_rank(scaled_rank: Column) -> Column:
    """Return the first value at or after a rank. The rank is scaled by 100 to avoid rounding errors."""
    return F.min(when(col("through") * 100 >= scaled_rank, col("value")))
