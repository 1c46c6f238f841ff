"""Ingest landing files into bronze, with an audit trail for every file."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.functions.file_names import (
    file_format,
    is_top_level,
    newest_first,
    object_path,
)
from wardlake.functions.times import truncate_to_date, utc_now
from wardlake.operators.ranking import first_per_key
from wardlake.session import map_concurrently, run_concurrently, shuffle_partitions
from wardlake.sources.lake import Lake
from wardlake.sources.landing import CHUNK_BYTES, ingest_to_bronze, list_landing_folder
from wardlake.sources.scratch import checkpoint, snapshot

# Source name recorded in the file registry when none is specified.
DEFAULT_SOURCE = "synthetic_generator"


def ingest_folder(
    lake: Lake,
    folder: str,
    source_name: str = DEFAULT_SOURCE,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Ingest a landing folder (see ``ingest``). Files can be any size, and only unregistered ones are opened."""
    new_files = _find_unregistered_files(
        lake.create(), checkpoint(list_landing_folder(lake.spark, folder)).rows
    )
    # Repartition explicitly: each row represents a whole file, which Spark cannot account for when sizing tasks.
    repartitioned = new_files.repartition(
        shuffle_partitions(lake.spark), F.hash("file_id")
    )
    return _register_files(
        lake,
        ingest_to_bronze(repartitioned, lake.folder("bronze").uri, folder, chunk_bytes),
        source_name,
    )


def ingest(lake: Lake, files: DataFrame, source_name: str = DEFAULT_SOURCE) -> int:
    """Write top-level files to ``bronze/<name>``, register them, log their row counts, and return the file count.

    Registry and log rows are committed atomically after the files are written. Already registered files are
    skipped, so the job is idempotent and a streaming query can safely replay a batch.
    """
    return _register_files(
        lake,
        ingest_to_bronze(
            _find_unregistered_files(lake.create(), files), lake.folder("bronze").uri
        ),
        source_name,
    )


def compact_audit(lake: Lake) -> None:
    """Compact the file registry and the ingestion log, which each gain one folder per ingestion."""
    tables = (lake.file_registry(), lake.ingestion_log())
    folder = _new_change_folder()
    if tables[0].exists() and len((head := tables[0].head()).files) > 1:
        map_concurrently(
            lake.spark,
            tables,
            lambda table: table.stage(table.read().hint("rebalance"), folder),
        )
        tables[0].switch(head, [folder])


def _new_change_folder() -> str:
    return f"_changes/{uuid.uuid4().hex}"


def _find_unregistered_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Return unregistered files, flagging the latest version of each path as ``newest`` based on metadata only."""
    new_files = files.where(is_top_level()).join(
        lake.file_registry().read(), col("file_id") == col("id"), "left_anti"
    )
    version_cols = ("file_path", "file_id", "landed_at")
    incoming = new_files.select(*version_cols, lit(True).alias("newest"))
    existing = (
        lake.bronze_files().read().select(*version_cols, lit(False).alias("newest"))
    )
    latest_files = first_per_key(
        incoming.union(existing), ["file_path"], [*newest_first(), "newest"]
    ).where("newest")
    # Ingestion cost is per file, and thousands of small files fit in one input split. The join reuses this shuffle.
    repartitioned = new_files.repartition(shuffle_partitions(lake.spark), "file_id")
    return repartitioned.join(
        latest_files.select("file_id", "newest"), "file_id", "left"
    )


def _register_files(lake: Lake, files: DataFrame, source_name: str) -> int:
    registry = lake.file_registry()
    log = lake.ingestion_log()
    bronze = lake.bronze_files()
    head = registry.head()
    folder = _new_change_folder()
    batch_id = bronze.note().get("batch", 0) + 1
    ingested = snapshot(files)
    if not ingested.count:
        return 0
    entries = ingested.rows.withColumns(
        {
            "id": col("file_id"),
            "source_name": lit(source_name),
            "file_name": col("file_path"),
            "object_path": object_path(),
            "file_format": file_format(),
            "status": lit("INGESTED"),
            "created_at": utc_now(),
            "ingest_date": truncate_to_date(utc_now()),
            "batch": lit(batch_id),
        }
    )
    staging_tasks = [partial(table.stage, entries, folder) for table in (registry, log)]
    run_concurrently(
        lake.spark,
        [
            partial(bronze.upsert, entries.where("newest"), note={"batch": batch_id}),
            *staging_tasks,
        ],
    )
    registry.switch(head, [*head.files, folder])
    return ingested.count


def ingested_files(lake: Lake) -> DataFrame:
    """Return every registered file with its logged row count and whether it is the current version in bronze."""
    current_files = (
        lake.bronze_files().read().select("file_id", lit(True).alias("in_bronze"))
    )
    return (
        _audit_trail(lake)
        .join(current_files, "file_id", "left")
        .fillna(False, ["in_bronze"])
    )


def bronze_objects(lake: Lake) -> DataFrame:
    """Return every bronze object with its delivery count and the metadata of its current version."""
    delivery_counts = (
        lake.file_registry()
        .read()
        .groupBy("object_path")
        .agg(count("*").alias("deliveries"))
    )
    current_files = (
        lake.bronze_files().read().select("file_id", "landed_at", "size_bytes")
    )
    return (
        current_files.join(_audit_trail(lake), "file_id")
        .join(delivery_counts, "object_path")
        .select(
            "object_path",
            "deliveries",
            "file_id",
            "landed_at",
            "file_format",
            "row_count",
            "size_bytes",
        )
    )


def _audit_trail(lake: Lake) -> DataFrame:
    entries = (
        lake.file_registry()
        .read()
        .join(lake.ingestion_log().read().drop("source_name"), "id")
    )
    return entries.select(
        col("id").alias("file_id"),
        "source_name",
        "file_name",
        "object_path",
        "file_format",
        "row_count",
        "status",
    )
