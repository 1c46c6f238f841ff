"""DataFrame helpers shared by the operators: applying Arrow functions, partitioning, and deduplicating by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.columns import ColumnOrName, coalesce_zero
from wardlake.llm.arrays import chunk_slices
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import sort_within_keys, row_number
from wardlake.operators.ranking import first_per_key
from wardlake.sources.scratch import snapshot
from wardlake.sources.shipping import ship_library

Columns = Mapping[str, Any]

# Text bytes per batch. Kept small because vectorized code uses tens of bytes of memory per byte of text.
_BATCH_TEXT_BYTES = 3 << 20
# Rows that share an id are assigned to shards in groups of at most this size.
_LOT_ROWS = 16


def text_chunk_slices(
    texts: pa.Array, target_bytes: int = _BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``target_bytes`` of text. Individual texts are never split."""
    for row_slice in chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), target_bytes
    ):
        yield row_slice
        _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain the peak allocation of every step."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to Arrow record batches, limiting batch size by the bytes in ``text_col`` if given."""
    spark_schema, arrow_schema = _prepare_schemas(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                text_chunk_slices(batch[text_col]) if text_col else [slice(None)]
            ):
                yield from pa.table(func(batch[row_slice]), arrow_schema).to_batches()

    return rows.mapInArrow(apply, spark_schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose a key that keeps group sizes bounded."""
    spark_schema, arrow_schema = _prepare_schemas(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return rows.groupBy(key).applyInArrow(apply, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    func: Callable[..., Columns],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups, as in ``map_groups``."""
    spark_schema, arrow_schema = _prepare_schemas(left, schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(left_group, right_group), arrow_schema)

    return (
        left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, spark_schema)
    )


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.table(columns, schema)


def _prepare_schemas(
    rows: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size``, at least one."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(parts: int | Column, *cols: ColumnOrName) -> Column:
    """Return a partition id from the hash of ``cols``, which is deterministic across task retries."""
    return pmod(xxhash64(*cols), lit(parts)).cast("int")


def one_to_a_task(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Repartition with one task per partition id. Hashing the ids would give some tasks several and others none."""
    return rows.repartitionById(parts, col(key))


def assign_shards(
    chunks: DataFrame, doc_ids: DataFrame, content_col: str, num_shards: int
) -> DataFrame:
    """Add a ``shard`` column to document chunks and repartition to one task per shard.

    ``doc_ids`` holds the ``doc_id`` of every document. Chunks are hashed by ``doc_id`` and ``piece``. When many rows
    share that key, they are ordered by a hash of ``content_col`` and salted in small groups, so shard size stays
    bounded even if most rows are duplicates. The result does not depend on input row order.
    """
    columns = chunks.columns
    salt = lit(0).cast("long")
    if not doc_ids.groupBy("doc_id").count().where(col("count") > _LOT_ROWS).isEmpty():
        materialized = snapshot(
            chunks.withColumns(
                {"digest": xxhash64(content_col), "row": monotonically_increasing_id()}
            )
        )
        chunks = (
            sort_within_keys(materialized, ["doc_id", "piece"], ["digest", "row"])
            .scan(place=row_number())
            .rows
        )
        salt = floor((col("place") - 1) / _LOT_ROWS)
    shard = hash_partition_id(num_shards, "doc_id", "piece", salt).alias("shard")
    return one_to_a_task(chunks.select(*columns, shard), "shard", num_shards)


def total_text_bytes(rows: DataFrame, row_overhead: int = 64) -> int:
    """Return the total bytes in ``text``, plus a per-row overhead so that empty texts cannot overload a task."""
    return rows.agg(
        coalesce_zero(
            F.sum(coalesce_zero(octet_length("text")).cast("long") + row_overhead)
        )
    ).first()[0]


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing the other columns in order.

    Duplicates are detected from the ids alone, and only rows with a duplicate id are compared.
    """
    rows = rows.where(isnotnull(key))
    duplicate_ids = snapshot(rows.groupBy(key).count().where("count > 1").select(key))
    if not duplicate_ids.count:
        return rows
    unique_rows = salted_join(
        rows, duplicate_ids, [key], "left_anti", spread_by=rows.columns
    )
    duplicate_rows = salted_join(
        rows, duplicate_ids, [key], "left_semi", spread_by=rows.columns
    )
    deduplicated = first_per_key(
        duplicate_rows, [key], [desc(name) for name in rows.columns]
    )
    return unique_rows.unionByName(deduplicated).select(rows.columns)


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, so other input columns cannot cause name conflicts."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        docs[text_col].cast("string").alias("text"),
        *extra_cols,
    )
