"""Partition keys that colocate rows which tend to arrive together. Each key has bounded cardinality."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, nullif, regexp_extract, year

from wardlake.functions.columns import ColumnOrName, coalesce_zero

IDS_PER_RANGE = 1_000_000
_NUM_RANGES = 4096


def by_id_range(column_name: str) -> Callable[[], Column]:
    """Partition by ranges of the ID's numeric suffix. IDs are sequential, so daily deliveries touch few partitions."""
    return (
        lambda: (_extract_number(column_name, r"(\d{1,18})\z") / IDS_PER_RANGE).cast(
            "long"
        )
        % _NUM_RANGES
    )


def by_delivery_month(column_name: str) -> Callable[[], Column]:
    """Partition by the month in a file name such as ``encounters_site1_20260314.csv``, or 0 if it has no date."""
    return lambda: _extract_number(column_name, r"(?<!\d)(20\d\d[01]\d)[0-3]\d(?!\d)")


def by_month(column_name: str) -> Callable[[], Column]:
    return lambda: month_number(column_name)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer such as 202603, or 0 for null."""
    return coalesce_zero(year(timestamp) * 100 + month(timestamp))


def _extract_number(column_name: str, pattern: str) -> Column:
    return coalesce_zero(
        nullif(regexp_extract(column_name, pattern, 1), lit("")).cast("long")
    )
