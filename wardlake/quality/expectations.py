"""Declarative data quality checks. All row-level checks on a table share one scan with minimal shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
)

from wardlake.functions.columns import coalesce_zero, sum_where


class QualityError(Exception):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class Expectation:
    """A check that passes if the fraction of checked rows that are unexpected is at most ``1 - mostly``."""

    kind: ClassVar[str]
    column: str
    mostly: float = field(default=1.0, kw_only=True)

    def checks(self) -> Column:
        return isnotnull(self.column)

    def rejects(self) -> Column:
        """Return a predicate for the checked rows that violate the expectation."""
        raise NotImplementedError

    def holds(self, checked_count: Column, unexpected_count: Column) -> Column:
        """Return whether the expectation passes for the given row counts. It passes if no rows were checked."""
        return coalesce(
            try_divide(checked_count - unexpected_count, checked_count) >= self.mostly,
            lit(True),
        )


@dataclass(frozen=True)
class NotNull(Expectation):
    """Expect non-null values. Empty strings pass."""

    kind = "not_null"

    def checks(self) -> Column:
        return lit(True)

    def rejects(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Unique(Expectation):
    """Expect unique values. Nulls are ignored, and every row with a duplicated value is unexpected."""

    kind = "unique"

    def rejects(self) -> Column:
        return col("_copies") > 1


@dataclass(frozen=True)
class Between(Expectation):
    """Expect values within inclusive bounds. A bound of ``None`` means unbounded."""

    kind = "between"
    low: float | None
    high: float | None

    def rejects(self) -> Column:
        return ~_is_within(col(self.column), self.low, self.high)


@dataclass(frozen=True)
class InSet(Expectation):
    """Expect values to be in the allowed set."""

    kind = "in_set"
    allowed: Sequence[str]

    def rejects(self) -> Column:
        return ~col(self.column).isin(list(self.allowed))


@dataclass(frozen=True)
class TimeOrder(Expectation):
    """Expect ``column <= end`` where both timestamps are non-null."""

    kind = "time_order"
    end: str

    def checks(self) -> Column:
        return lit(True)

    def rejects(self) -> Column:
        return col(self.column) > col(self.end)


@dataclass(frozen=True)
class RowCount(Expectation):
    """Expect a row count within inclusive bounds. A bound of ``None`` means unbounded."""

    kind = "row_count"
    column: str = field(default="*", init=False)
    low: float | None = None
    high: float | None = None

    def checks(self) -> Column:
        return lit(True)

    def rejects(self) -> Column:
        return lit(False)

    def holds(self, checked_count: Column, unexpected_count: Column) -> Column:
        return _is_within(checked_count, self.low, self.high)


def _is_within(value: Column, low: float | None, high: float | None) -> Column:
    return value.between(
        float("-inf") if low is None else low, float("inf") if high is None else high
    )


def evaluate(df: DataFrame, expectations: Mapping[int, Expectation]) -> DataFrame:
    """Evaluate the numbered expectations and return one result row for each.

    Columns: ``number``, ``kind``, ``column_name``, ``table_rows``, ``checked``, ``unexpected``, ``findings`` and
    ``success``. ``findings`` equals ``unexpected``, except that a ``Unique`` check counts each duplicated value once.
    """
    row_checks: dict[int, Expectation] = {}
    unique_checks: dict[str, dict[int, Expectation]] = {}
    for number, expectation in expectations.items():
        group = (
            unique_checks.setdefault(expectation.column, {})
            if isinstance(expectation, Unique)
            else row_checks
        )
        group[number] = expectation

    scans = [
        (df.groupBy(column).agg(count("*").alias("_copies")), group)
        for column, group in unique_checks.items()
    ]
    if row_checks:
        scans.append((df.withColumn("_copies", lit(1)), row_checks))
    return reduce(
        DataFrame.union,
        (_aggregate_results(weighted_df, group) for weighted_df, group in scans),
    )


def _aggregate_results(
    weighted_df: DataFrame, expectations: Mapping[int, Expectation]
) -> DataFrame:
    """Evaluate the expectations in a single aggregation, weighting each row by ``_copies``."""
    weight = col("_copies")

    def build_result(number: int, expectation: Expectation) -> Column:
        is_checked = expectation.checks()
        is_unexpected = is_checked & expectation.rejects()
        checked_count = sum_where(is_checked, weight)
        unexpected_count = sum_where(is_unexpected, weight)
        labels = map(lit, (number, expectation.kind, expectation.column))
        counts = (
            coalesce_zero(F.sum(weight)),
            checked_count,
            unexpected_count,
            count_if(is_unexpected),
        )
        return struct(
            *labels, *counts, expectation.holds(checked_count, unexpected_count)
        )

    results_df = weighted_df.select(
        array(*(build_result(*item) for item in expectations.items())).alias("results")
    )
    columns = (
        "number",
        "kind",
        "column_name",
        "table_rows",
        "checked",
        "unexpected",
        "findings",
        "success",
    )
    return results_df.select(inline("results")).toDF(*columns)


def require(report_df: DataFrame, success_column: str) -> None:
    """Raise ``QualityError`` if ``success_column`` is false for any row. The report has one row per check."""
    failures = report_df.where(~col(success_column)).collect()
    if failures:
        raise QualityError(
            "\n".join(
                [
                    f"failed checks: {len(failures)}",
                    *(str(row.asDict()) for row in failures),
                ]
            )
        )
