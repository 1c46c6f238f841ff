"""Joins for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardlake.functions.columns import coalesce_zero
from wardlake.session import max_broadcast_rows, min_split_rows, shuffle_partitions
from wardlake.sources.scratch import Materialized, snapshot

# Expected number of sampled rows, during hot key detection, for the smallest key worth splitting.
_MIN_HOT_KEY_SAMPLES = 8

_MAX_BROADCAST_TEXT_BYTES = 32 << 20


def salted_join(
    left: DataFrame,
    right: DataFrame | Materialized,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    per_group: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` to distribute them across tasks.

    Spark's AQE skew join optimization does not apply when either side is an aggregate on the join key or such an
    aggregate follows the join, which is the usual case here. Instead, ``left`` is sampled to find keys with more than
    one task's share of the rows. Their rows are salted with a hash of ``spread_by`` (columns that distinguish rows
    within a key), and only the matching rows of ``right`` are replicated. Sampling affects partition balance, never
    the result.

    If ``right`` is materialized and known to be small, it is broadcast instead.

    ``per_group`` adds window aggregates over the joined rows, partitioned by ``keys`` and ``spread_by``. The join's
    shuffle already co-locates those rows, so no second shuffle is needed.
    """

    def with_aggregates(joined: DataFrame, *salt_cols: str) -> DataFrame:
        for name, aggregate in (per_group or {}).items():
            joined = joined.withColumn(
                name, aggregate.over(Window.partitionBy(*keys, *salt_cols, *spread_by))
            )
        return joined

    if isinstance(right, Materialized):
        if _is_broadcastable(right):
            return with_aggregates(left.join(broadcast(right.rows), list(keys), how))
        right = right.rows

    key_hash = xxhash64(*keys)
    row_hash = xxhash64(*spread_by)
    hot_keys = broadcast(_find_hot_keys(left, key_hash, row_hash))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_left = with_salt(left, pmod(row_hash, num_salts))
    replicated_right = with_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return with_aggregates(
        salted_left.join(replicated_right, [*keys, "_salt"], how), "_salt"
    ).drop("_salt")


def lookup(
    left: DataFrame, right: Materialized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on non-skewed keys. If ``right`` is known to be small, broadcast it to avoid shuffling ``left``."""
    return left.join(
        broadcast(right.rows) if _is_broadcastable(right) else right.rows,
        list(keys),
        how,
    )


def _is_broadcastable(side: Materialized) -> bool:
    within_row_limit = side.count <= max_broadcast_rows(side.rows.sparkSession)
    return (
        within_row_limit
        and (side.metrics.get("text_bytes") or 0) <= _MAX_BROADCAST_TEXT_BYTES
    )


def _find_hot_keys(df: DataFrame, key_hash: Column, row_hash: Column) -> DataFrame:
    """Find keys with more than ``1 / num_buckets`` of a deterministic sample. Fewer than ``num_buckets`` qualify."""
    num_buckets = 2 * shuffle_partitions(df.sparkSession)
    sample_rate = min(1.0, _MIN_HOT_KEY_SAMPLES / min_split_rows(df.sparkSession))
    counts = (
        df.where(F.abs(row_hash / 2.0**63) <= sample_rate)
        .groupBy(key_hash.alias("_key"))
        .count()
    )
    sample_size = counts.select(F.sum("count")).scalar()
    return (
        counts.where(col("count") >= _MIN_HOT_KEY_SAMPLES)
        .select("_key", ceil(col("count") * num_buckets / sample_size).alias("_salts"))
        .where("_salts > 1")
    )


def find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null key occurs more than once. Counting uses only the key column."""
    counts = df.where(isnotnull(key)).groupBy(key).count().where("count > 1")
    duplicate_keys = snapshot(
        counts, total=coalesce_zero(F.sum("count")), most=coalesce_zero(F.max("count"))
    )
    spark = df.sparkSession
    rows_per_task = max(
        min_split_rows(spark),
        duplicate_keys.metrics["total"] // shuffle_partitions(spark),
    )
    if duplicate_keys.metrics["most"] <= rows_per_task:
        return df.join(duplicate_keys.rows, key, "left_semi")

    # A hot key's rows may be exact duplicates, which salting cannot spread, so broadcast the hot keys to avoid
    # shuffling those rows. There are fewer hot keys than shuffle partitions.
    hot_keys = broadcast(duplicate_keys.rows.where(col("count") > rows_per_task))
    non_hot_duplicates = df.join(hot_keys, key, "left_anti").join(
        duplicate_keys.rows, key, "left_semi"
    )
    return non_hot_duplicates.union(df.join(hot_keys, key, "left_semi"))


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` are not in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_anti")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` are in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_semi")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    return left.join(
        right_keys, [equal_null(key, f"_other_{key}") for key in keys], how
    )
