"""Idempotent upserts of newly landed files and documents into stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    count_distinct,
    desc,
    isnull,
    lit,
    when,
)

from wardlake.entities import PATIENTS, Entity
from wardlake.functions.file_names import is_top_level, newest_first, object_path
from wardlake.functions.partitions import by_delivery_month
from wardlake.operators.ranking import first_per_key
from wardlake.plans.deliveries import read_records
from wardlake.plans.resources import flatten_resources
from wardlake.plans.silver import parse_rows_with_ids
from wardlake.sources.lake import Lake
from wardlake.sources.table import Change, Table


def upsert_deliveries(lake: Lake, entity: Entity, files: DataFrame) -> Change:
    """Upsert landed CSV files into silver, using the most recently delivered record for each id."""
    records = parse_rows_with_ids(
        read_records(files, entity).where("well_formed"), entity
    )
    latest_records = first_per_key(
        records, [entity.key], [*newest_first(), desc("record_number")]
    )
    return _apply_corrections(lake, entity, latest_records)


def merge_resources(lake: Lake, documents: DataFrame) -> Change:
    """Upsert silver patients from the latest JSON resource per id. Missing fields keep their existing values."""
    latest = first_per_key(
        flatten_resources(documents),
        ["patient_id"],
        [desc("landed_at"), desc("document_id")],
    )
    patients = latest.withColumn("source_system", lit(None).cast("string"))
    update_exprs = {
        name: coalesce(name, f"previous.{name}") for name in PATIENTS.attributes
    }
    return _apply_corrections(lake, PATIENTS, patients, update_exprs)


def _apply_corrections(
    lake: Lake,
    entity: Entity,
    updates: DataFrame,
    update_exprs: Mapping[str, Column] | None = None,
) -> Change:
    """Merge into silver, first saving the changed rows as corrections so that later cleaning cannot revert them."""
    silver = lake.silver(entity).create()
    diff = silver.compare(updates.select(*entity.columns), update_exprs)
    lake.corrections(entity).create().upsert(diff.rows)
    return silver.apply(diff)


def with_change_labels(table: Table, change: Change) -> DataFrame:
    """Return a table's rows labeled 'inserted', 'updated' or 'unchanged' according to a merge result."""
    change_type = when(isnull("previous"), "inserted").otherwise("updated")
    changed_keys = change.rows.select(*table.keys, change_type.alias("change"))
    return (
        table.read()
        .join(changed_keys, list(table.keys), "left")
        .fillna("unchanged", ["change"])
    )


def object_registry(lake: Lake) -> Table:
    """Return the registry table, which has one row per bronze object recording when and how often it was seen."""
    schema = {
        "object_path": "string",
        "first_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
        "times_seen": "bigint",
        "change": "string",
    }
    return lake.table(
        "audit/object_registry",
        schema,
        ["object_path"],
        by_delivery_month("object_path"),
    )


def upsert_object_registry(
    lake: Lake, registrations: DataFrame, files: DataFrame
) -> None:
    """Deduplicate registrations to one row per object and merge in newly landed files.

    Registration and landing events are also stored, so replayed events are not double-counted. ``change`` is
    'inserted' for objects found only in landed files, 'updated' if also registered, or 'unchanged' if only registered.
    """
    schema = {"object_path": "string", "seen_at": "timestamp_ntz", "landed": "boolean"}
    event_log = lake.table(
        "audit/object_sightings",
        schema,
        ["object_path"],
        by_delivery_month("object_path"),
    ).create()
    registered = registrations.select("object_path", "created_at", lit(False))
    landed = files.where(is_top_level()).select(object_path(), "landed_at", lit(True))
    new_events = event_log.unseen(registered.union(landed).toDF(*schema)).rows

    object_history = event_log.lookup(new_events).union(new_events)
    change_type = (
        when(bool_and("landed"), "inserted")
        .when(bool_or("landed"), "updated")
        .otherwise("unchanged")
    )
    objects = object_history.groupBy("object_path").agg(
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
        count_distinct("seen_at").alias("times_seen"),
        change_type.alias("change"),
    )
    object_registry(lake).create().upsert(objects)
    event_log.append(new_events)
