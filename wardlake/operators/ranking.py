"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based row number in ``place``.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at most ``n`` rows
    per key, so even a key with a third of all rows adds negligible load to the reduce task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")
