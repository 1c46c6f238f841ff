"""Bronze to silver: trim and cast raw string columns, and deduplicate by id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from wardlake.entities import Entity
from wardlake.functions.columns import nulls_last
from wardlake.functions.parsing import read_as
from wardlake.functions.times import to_utc, time_literal
from wardlake.operators.joins import null_safe_anti_join
from wardlake.operators.ranking import first_per_key
from wardlake.sources.csv_files import read_csv, write_csv
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import snapshot
from wardlake.sources.table import Change, CommitMetadata

# Compressed or multiline CSV is not splittable (one task per file), so extracts are written as many files.
_ROWS_PER_FILE = 100_000


@cache
def typed_columns(entity: Entity) -> dict[str, Column]:
    """Return the expressions that parse each raw string column into its schema type."""
    return {name: read_as(name, data_type) for name, data_type in entity.schema.items()}


@cache
def has_ids(entity: Entity) -> Column:
    """Return a predicate for a non-empty primary key and patient id. It tests the raw strings to allow pushdown."""
    return (col(entity.key) != "") & (col("patient_id") != "")


@cache
def precedence(entity: Entity) -> tuple[Column, ...]:
    """Return the sort order for deduplication. It depends only on column values, never on arrival order."""
    return tuple(asc_nulls_last(name) for name in entity.attributes)


def parse(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Trim and cast the entity's columns. No rows are dropped, and other columns pass through."""
    return raw_df.withColumns(typed_columns(entity))


def parse_rows_with_ids(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the parsed rows that have both a primary key and a patient id."""
    return parse(raw_df.where(has_ids(entity)), entity)


def clean(raw_df: DataFrame, entity: Entity, within: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows and deduplicate on the id and ``within`` columns, keeping the first row by ``precedence``.

    Rows without a patient id sort last for their key, so filtering them out first does not change the result.
    """
    parsed_df = parse_rows_with_ids(raw_df.select(*entity.columns, *within), entity)
    return first_per_key(parsed_df, [entity.key, *within], precedence(entity))


def write_bronze_extract(lake: Lake, entity: Entity, raw_df: DataFrame) -> None:
    """Overwrite ``bronze/<entity>`` with raw rows as gzipped CSV, the format used for bulk extracts and archives."""
    path = lake.path(f"bronze/{entity.name}")
    write_csv(
        raw_df.select(*entity.columns),
        path,
        compression="gzip",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def read_bronze(lake: Lake, entity: Entity) -> DataFrame:
    """Read all of an entity's bronze rows as strings, with their ``source_file`` and ``landed_at``.

    Includes the records of ingested files and any CSV extract at ``bronze/<entity>`` or ``bronze/<entity>.csv``.
    """
    lineage = {
        "source_file": col("_metadata.file_name"),
        "landed_at": to_utc("_metadata.file_modification_time"),
    }
    source_dfs = [
        read_csv(
            lake.spark, lake.path(f"bronze/{extract}"), entity.text_schema
        ).withColumns(lineage)
        for extract in _extract_names(entity)
        if lake.folder(f"bronze/{extract}").exists()
        and not _was_ingested(lake, extract)
    ]
    records = lake.bronze_records(entity)
    if records.exists():
        source_dfs.append(
            records.read().select(
                *entity.columns, col("file_name").alias("source_file"), "landed_at"
            )
        )
    if not source_dfs:
        raise FileNotFoundError(f"the lake at {lake.root} has no bronze {entity.name}")
    return reduce(DataFrame.union, source_dfs)


def _extract_names(entity: Entity) -> tuple[str, str]:
    return entity.name, f"{entity.name}.csv"


def _was_ingested(lake: Lake, name: str) -> bool:
    files = lake.bronze_files()
    return (
        name.endswith(".csv")
        and files.has_rows()
        and not files.read().where(col("file_path") == name).isEmpty()
    )


def filter_landed_between(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter to rows where ``since <= landed_at < before``. Both bounds are optional."""
    if since:
        df = df.where(col("landed_at") >= time_literal(since))
    if before:
        df = df.where(col("landed_at") < time_literal(before))
    return df


def rebuild_silver(lake: Lake, entity: Entity) -> int:
    """Overwrite ``silver/<entity>`` with the cleaned bronze rows and merged corrections, and return the row count."""
    extract_paths = (
        lake.path(f"bronze/{extract}") for extract in _extract_names(entity)
    )
    lake = lake.sized_for(
        *extract_paths, lake.bronze_records(entity).path, lake.corrections(entity).path
    )
    watermark = _bronze_watermark(lake, entity)
    clean_df = clean(read_bronze(lake, entity), entity)
    if lake.corrections(entity).has_rows():
        corrections_df = lake.corrections(entity).read()
        clean_df = clean_df.join(corrections_df, entity.key, "left_anti").unionByName(
            corrections_df
        )
    return lake.silver(entity).replace(clean_df, watermark)


def merge_into_silver(
    lake: Lake, entity: Entity, raw_df: DataFrame, note: CommitMetadata | None = None
) -> Change:
    """Clean raw rows and upsert them into silver. The result matches a full rebuild from all input so far.

    Keeping the first row by ``precedence`` is order-independent and idempotent, so rows can safely be replayed.
    """
    updates_df = clean(raw_df, entity)
    if lake.corrections(entity).has_rows():
        updates_df = snapshot(updates_df).rows
        updates_df = null_safe_anti_join(
            updates_df, lake.corrections(entity).lookup(updates_df), [entity.key]
        )
    incoming = nulls_last(entity.attributes)
    existing = nulls_last(f"previous.{name}" for name in entity.attributes)
    return (
        lake.silver(entity)
        .create()
        .merge(updates_df, when=incoming < existing, note=note)
    )


def absorb_bronze(lake: Lake, entity: Entity) -> Change:
    """Incrementally merge the bronze records ingested since the last call into silver.

    New records are selected by batch rather than by time, as a file can land with an old modification time. The
    table is fully rebuilt on the first run, and whenever a redelivered file has retracted its earlier rows.
    """
    records = lake.bronze_records(entity).create()
    silver = lake.silver(entity)
    applied = silver.note()
    watermark = _bronze_watermark(lake, entity)
    if applied.get("lineage") != watermark["lineage"]:
        rebuild_silver(lake, entity)
    elif applied["batch"] != watermark["batch"]:
        return merge_into_silver(
            lake,
            entity,
            records.read().where(col("batch") > applied["batch"]),
            watermark,
        )
    return Change(None, silver.head().stamp)


def _bronze_watermark(lake: Lake, entity: Entity) -> CommitMetadata:
    records = lake.bronze_records(entity)
    return (
        {"lineage": records.head().lineage, "batch": records.note().get("batch", 0)}
        if records.exists()
        else {}
    )
