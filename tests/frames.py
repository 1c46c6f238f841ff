"""Builders for small test DataFrames. They use Arrow to avoid starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.entities import Entity, Schema, to_ddl
from wardlake.sources.datasets import SCHEMAS

DEFAULT_LANDED_AT = datetime(2026, 3, 1)


def make_df(
    spark: SparkSession, schema: str | Schema, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from dicts or from tuples in schema order. Missing fields are null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_df(
    spark: SparkSession,
    entity: Entity,
    *rows: Sequence[str | None],
    landed_at: datetime = DEFAULT_LANDED_AT,
) -> DataFrame:
    """Build a DataFrame of raw rows for an entity, all from the same source file."""
    file_metadata = {"source_file": f"{entity.name}.csv", "landed_at": landed_at}
    return make_df(
        spark,
        SCHEMAS[f"raw_{entity.name}"],
        [{**dict(zip(entity.columns, row)), **file_metadata} for row in rows],
    )


def make_landing_files_df(
    spark: SparkSession, *files: tuple[int, str, str]
) -> DataFrame:
    """Build a landing files DataFrame from (ID, name, text) tuples. Higher IDs get later landing timestamps."""
    rows = [
        (file_id, name, DEFAULT_LANDED_AT.replace(minute=file_id), text)
        for file_id, name, text in files
    ]
    return make_df(spark, SCHEMAS["landing_files"], rows)
