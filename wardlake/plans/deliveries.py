"""Parse delivered CSV files into bronze records, using each file's own header to handle the sites' schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    size,
)

from wardlake.entities import Entity
from wardlake.functions import csv_text
from wardlake.functions.file_names import is_delivery_of, newest_first
from wardlake.functions.times import truncate_to_date, utc_now
from wardlake.operators.ranking import first_per_key
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.landing import read_chunks
from wardlake.sources.scratch import checkpoint

# One task splits a text into records. Field parsing is then distributed across tasks in batches of this size.
_RECORDS_PER_RUN = 1000


def read_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the latest delivery of each file name into one row per record, with entity columns as untrimmed strings.

    Columns missing from the header or the record are null. ``well_formed`` is true if the record has the same number
    of fields as its header. ``files`` holds either whole file contents or the chunks returned by ``bronze_texts``.
    """
    deliveries = files.where(is_delivery_of(entity))
    if "records_before" not in files.columns:
        latest_files = first_per_key(
            deliveries.drop("file_text"), ["file_path"], newest_first()
        )
        deliveries = deliveries.join(latest_files, "file_id", "left_semi").withColumn(
            "records_before", lit(0)
        )
    header_positions = array(
        *(array_position("header", name) for name in entity.columns)
    ).cast("array<int>")
    records = (
        deliveries.withColumn("header", csv_text.parse_header("file_text"))
        .withColumns({"places": header_positions, "width": size("header")})
        .select("*", posexplode(csv_text.records("file_text")).alias("line", "record"))
        .where("line > 0")
        .repartition("file_id", "records_before", floor(col("line") / _RECORDS_PER_RUN))
        .withColumn("fields", csv_text.fields("record"))
    )

    def get_field(column_index: int) -> Column:
        return nullif(get("fields", get("places", column_index) - 1), lit(""))

    return records.select(
        col("file_path").alias("file_name"),
        "file_id",
        "landed_at",
        (col("records_before") + col("line")).cast("bigint").alias("record_number"),
        *(get_field(index).alias(name) for index, name in enumerate(entity.columns)),
        (size("fields") == col("width")).alias("well_formed"),
    )


def bronze_texts(lake: Lake, chosen: Column | bool = True) -> DataFrame:
    """Read the bronze files that match the ``chosen`` filter in chunks of bounded size. Non-CSV files have no text."""
    return read_chunks(
        lake.bronze_files().read().where(lit(chosen)), lake.folder("bronze").uri
    )


def store_records(lake: Lake, entity: Entity, files: DataFrame) -> None:
    """Write well-formed records to bronze and quarantine the rest, replacing existing records from the same files."""
    _upsert_records(
        lake, entity, read_records(files, entity), files.where(is_delivery_of(entity))
    )


def restore_records(lake: Lake, entity: Entity, archive_df: DataFrame) -> None:
    """Initialize bronze from archived rows. They keep their ``source_file``, so a redelivered file replaces them."""
    metadata = {
        "file_name": col("source_file"),
        "record_number": lit(None),
        "ingest_date": truncate_to_date("landed_at"),
    }
    lake.bronze_records(entity).replace(
        archive_df.withColumns({**metadata, "batch": lit(0)})
    )


def unpack_bronze_files(lake: Lake, entities: Sequence[Entity]) -> None:
    """Incrementally load records from the files added to bronze since this job last completed."""
    files = lake.bronze_files()
    latest_batch = files.note().get("batch", 0)

    def load_new_files(entity: Entity) -> None:
        last_processed_batch = (
            lake.bronze_records(entity).create().note().get("files", 0)
        )
        if last_processed_batch != latest_batch:
            is_new = col("batch") > last_processed_batch
            records = read_records(
                bronze_texts(lake, is_new & is_delivery_of(entity)), entity
            )
            _upsert_records(
                lake, entity, records, files.read().where(is_new), files=latest_batch
            )

    map_concurrently(lake.spark, entities, load_new_files)


def _upsert_records(
    lake: Lake, entity: Entity, records: DataFrame, source_files: DataFrame, **note: int
) -> None:
    bronze = lake.bronze_records(entity).create()
    file_names = source_files.select(col("file_path").alias("file_name"))
    batch = bronze.note().get("batch", 0) + 1
    records = checkpoint(
        records.withColumns(
            {"ingest_date": truncate_to_date(utc_now()), "batch": lit(batch)}
        )
    ).rows
    lake.malformed_records(entity).create().upsert(
        records.where("NOT well_formed"), dropping=file_names
    )
    # A restored archive can be far larger than a day's files, so repartitioning it by month is deferred to compaction.
    bronze.upsert(
        records.where("well_formed"),
        dropping=file_names,
        note={**note, "batch": batch},
        regroup=False,
    )


def read_stored_records(lake: Lake, entity: Entity) -> DataFrame:
    """Return the union of bronze and quarantined records, distinguished by the ``well_formed`` flag."""
    accepted = lake.bronze_records(entity).read().withColumn("well_formed", lit(True))
    malformed = (
        lake.malformed_records(entity).read().withColumn("well_formed", lit(False))
    )
    return accepted.union(malformed).drop("landed_at", "ingest_date", "batch")
