"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from wardlake.sources.files import Folder

_APP_FOLDERS: dict[str, str] = {}
_SCOPED_TEMP_FOLDER: ContextVar[str | None] = ContextVar("short_lived", default=None)


@dataclass(frozen=True)
class Materialized:
    """A DataFrame with truncated lineage, plus the row count and other metrics observed while writing it.

    Operators accept this instead of a DataFrame when they need rows that are cheap to re-read and a known row count.
    """

    rows: DataFrame
    count: int
    metrics: dict[str, Any]

    def derive(self, rows: DataFrame, growth: int = 1) -> Materialized:
        """Wrap a cheap transformation of this result that produces at most ``growth`` rows per input row."""
        return replace(self, rows=rows, count=self.count * growth)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        Folder(spark, tempfile.gettempdir()).create_temporary_child("wardlake")
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage, valid for the lifetime of the application."""
    parent = shared_folder(spark)
    if parent not in _APP_FOLDERS:
        _APP_FOLDERS[parent] = Folder(spark, parent).create_temporary_child("wardlake")
    return f"{_APP_FOLDERS[parent]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_snapshots(spark: SparkSession) -> Iterator[None]:
    """Write snapshots taken inside the block to a temporary folder that is deleted on exit.

    Use this for a step of a long-running application that persists its result elsewhere.
    """
    with Folder(spark, shared_folder(spark)).temporary_child("wardlake") as folder:
        token = _SCOPED_TEMP_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPED_TEMP_FOLDER.reset(token)


def measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation so the next action on ``rows`` reports ``count`` and ``metrics`` without an extra pass."""
    observation = Observation()
    aggregates = (
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **metrics}.items()
    )
    return rows.observe(observation, *aggregates), observation


def _text_bytes(rows: DataFrame) -> Column:
    """Sum the bytes of all string and binary values, including struct fields, since these can make a few rows large."""

    def iter_byte_sizes(
        value: DataFrame | Column, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StringType | BinaryType):
            yield coalesce(octet_length(value), lit(0))
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_byte_sizes(value[field.name], field.dataType)

    return F.sum(sum(iter_byte_sizes(rows, rows.schema), lit(0).cast("long")))


def checkpoint(rows: DataFrame, **metrics: Column) -> Materialized:
    """Checkpoint ``rows`` so multiple consumers can reuse them without recomputation."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    observed_df, observation = measured(rows, text_bytes=_text_bytes(rows), **metrics)
    checkpointed_df = observed_df.checkpoint()
    metric_values = observation.get
    return Materialized(checkpointed_df, metric_values["count"], metric_values)


def snapshot(rows: DataFrame, **metrics: Column) -> Materialized:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, so Spark plans joins using the actual size.

    Use this in loops: a checkpoint inherits the size estimate of its lineage, which multiplies with every join.
    """
    spark = rows.sparkSession
    path = (
        f"{_SCOPED_TEMP_FOLDER.get()}/{uuid.uuid4().hex}"
        if _SCOPED_TEMP_FOLDER.get()
        else scratch_path(spark, "snapshot")
    )
    observed_df, observation = measured(rows, text_bytes=_text_bytes(rows), **metrics)
    observed_df.write.parquet(path)
    metric_values = observation.get
    return Materialized(
        spark.read.schema(rows.schema).parquet(path),
        metric_values["count"],
        metric_values,
    )
