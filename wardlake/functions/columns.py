"""General-purpose column helpers with no direct built-in equivalent in Spark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    named_struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, as_column(value))))


def nulls_last(columns: Iterable[ColumnOrName]) -> Column:
    """Build a struct sort key equivalent to ``ORDER BY columns NULLS LAST``, for ``min``, ``min_by`` and ``<``."""
    fields = []
    for index, column in enumerate(columns):
        fields += [lit(f"null_{index}"), isnull(column), lit(f"value_{index}"), column]
    return named_struct(*fields)


def labels_where(**conditions: Column) -> Column:
    """Return an array of the labels whose condition is true, in argument order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
