"""Reports on data dropped during cleaning: rejected rows, conflicting duplicates and lost corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    equal_null,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from wardlake.entities import LINEAGE_SCHEMA, Entity
from wardlake.functions.columns import is_true, labels_where, nulls_last
from wardlake.functions.times import descending_time_key
from wardlake.operators.joins import salted_join, find_duplicates_by_key
from wardlake.plans.silver import has_ids, parse, typed_columns
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import checkpoint
from wardlake.sources.table import Table


def _find_duplicate_id_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows with a duplicate id, adding that id as ``record_id``.

    Most ids are unique. Counting on the id column alone avoids parsing and comparing their rows.
    """
    return find_duplicates_by_key(
        raw_df.withColumn("record_id", typed_columns(entity)[entity.key]), "record_id"
    )


def rejected_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return every raw row that does not reach silver, unchanged, with its rejection ``reason``.

    The reasons are 'null_id', 'null_patient', 'repeat' and 'conflict'. If several rows match the silver row,
    the one that landed first is treated as its source.
    """
    missing_id_reason = when(col(entity.key) != "", "null_patient").otherwise("null_id")
    missing_ids_df = raw_df.where(~is_true(has_ids(entity))).withColumn(
        "reason", missing_id_reason
    )

    # Duplicates may match in every column. Row ids distinguish them, and checkpointing keeps those ids stable.
    dedup_columns = {
        "content": nulls_last(entity.attributes),
        "row_id": monotonically_increasing_id(),
    }
    duplicates_df = _find_duplicate_id_rows(
        raw_df.where(has_ids(entity)), entity
    ).withColumn("delivered", struct(*raw_df.columns))
    candidates = checkpoint(
        parse(duplicates_df, entity).withColumns(dedup_columns).drop(*entity.columns)
    )
    retained_df = candidates.rows.groupBy("record_id").agg(
        F.min(struct("content", "landed_at", "source_file", "row_id")).alias("kept")
    )
    rejected_duplicates_df = (
        salted_join(
            candidates.rows,
            candidates.derive(retained_df),
            ["record_id"],
            spread_by=["row_id"],
        )
        .where("row_id != kept.row_id")
        .select(
            "delivered.*",
            when(col("content") == col("kept.content"), "repeat").otherwise("conflict"),
        )
    )
    return missing_ids_df.union(rejected_duplicates_df)


def quarantine(lake: Lake, entity: Entity) -> Table:
    """Return the entity's quarantine table, which stores rejected rows with all their raw fields."""
    return lake.table(
        f"quarantine/rejected/{entity.name}",
        {**entity.text_schema, **LINEAGE_SCHEMA, "reason": "string"},
    )


def quarantine_index(lake: Lake, entity: Entity) -> DataFrame:
    """Return the ids, lineage and rejection reason of each quarantined row."""
    parsed_columns = typed_columns(entity)
    id_columns = parsed_columns[entity.key].alias("record_id"), parsed_columns[
        "patient_id"
    ].alias("patient_id")
    return (
        quarantine(lake, entity).read().select(*id_columns, *LINEAGE_SCHEMA, "reason")
    )


def conflicting_duplicates(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the ids whose duplicate rows have conflicting values, with the columns that differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | ~count(name).isin(0, count("*"))

    versions_df = (
        parse(_find_duplicate_id_rows(raw_df, entity), entity)
        .groupBy("record_id", *entity.attributes)
        .count()
    )
    differing_columns = labels_where(
        **{name: has_conflict(name) for name in entity.attributes}
    )
    return (
        versions_df.groupBy("record_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            array_join(differing_columns, ",").alias("differing_columns"),
        )
        .where("version_count > 1")
    )


def lost_corrections(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the ids whose silver row differs from the latest delivered version, with the outdated columns.

    Cleaning deduplicates by content to be independent of arrival order. The trade-off is that it can drop corrections.
    """
    record = struct(*entity.attributes)
    content_sort_key = nulls_last(entity.attributes)
    comparison_df = (
        parse(_find_duplicate_id_rows(raw_df.where(has_ids(entity)), entity), entity)
        .groupBy("record_id")
        .agg(
            min_by(record, content_sort_key).alias("kept"),
            min_by(
                record, struct(descending_time_key("landed_at"), content_sort_key)
            ).alias("latest"),
            F.max("landed_at").alias("corrected_at"),
        )
    )
    outdated_columns = labels_where(
        **{
            name: ~equal_null(f"kept.{name}", f"latest.{name}")
            for name in entity.attributes
        }
    )
    return comparison_df.where("kept != latest").select(
        "record_id",
        "corrected_at",
        array_join(outdated_columns, ",").alias("outdated_columns"),
    )
