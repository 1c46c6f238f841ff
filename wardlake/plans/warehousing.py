"""Load silver tables into the warehouse and build the staging views and marts on top of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    posexplode,
)

from wardlake.entities import ENCOUNTERS, ENTITIES, Entity
from wardlake.functions.columns import coalesce_zero
from wardlake.plans import marts
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.warehouse import Warehouse


def load_rows(
    spark: SparkSession,
    warehouse: Warehouse,
    read_silver: Callable[[Entity], DataFrame],
    entities: Sequence[Entity],
) -> int:
    """Overwrite each entity's warehouse table with the rows from ``read_silver``, and return the total row count."""
    return sum(
        map_concurrently(
            spark,
            entities,
            lambda entity: warehouse.load(entity.warehouse_table, read_silver(entity)),
        )
    )


def load_silver(lake: Lake, warehouse: Warehouse) -> int:
    """Load the three silver tables. Target tables are not dropped, so their grants and views are preserved."""
    return load_rows(
        lake.spark, warehouse, lambda entity: lake.silver(entity).read(), ENTITIES
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-table control totals to detect missing or duplicate rows, truncated text and shifted timestamps."""

    def compute_totals(entity: Entity) -> DataFrame:
        string_columns = [
            name for name, data_type in entity.schema.items() if data_type == "string"
        ]
        null_cells = sum(isnull(name).cast("int") for name in entity.columns)
        timestamp = col(entity.time_column).cast("timestamp_ntz")
        return warehouse.read(entity.warehouse_table).select(
            lit(entity.warehouse_table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("patient_id").alias("patient_count"),
            coalesce_zero(F.sum(null_cells)).alias("null_cells"),
            coalesce_zero(F.sum(length(concat_ws("", *string_columns)))).alias(
                "text_length"
            ),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )

    return reduce(DataFrame.union, map(compute_totals, ENTITIES))


def publish_staging_views(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Create or replace the staging views that expose the silver tables to the marts."""
    for entity in entities:
        warehouse.create_view(
            entity.staging_view, entity.warehouse_table, entity.columns
        )


def describe_staging_views(warehouse: Warehouse) -> DataFrame:
    """Return each staging view's columns with their ordinal position, row count and non-null count."""

    def describe_view(entity: Entity) -> DataFrame:
        df = warehouse.read(entity.staging_view)
        counts_df = df.select(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        return counts_df.select(
            "row_count", posexplode("filled").alias("place", "filled_count")
        ).select(
            lit(entity.staging_view).alias("view_name"),
            get(lit(df.columns), "place").alias("column_name"),
            (col("place") + 1).alias("position"),
            "row_count",
            "filled_count",
        )

    return reduce(DataFrame.union, map(describe_view, ENTITIES))


def build_patient_summary(warehouse: Warehouse) -> int:
    """Rebuild the patient mart from the staging views."""
    views = (warehouse.read(entity.staging_view) for entity in ENTITIES)
    return warehouse.load("patient_summary", marts.patient_summary(*views))


def build_provider_utilization(warehouse: Warehouse) -> int:
    """Rebuild the provider mart from the encounters staging view."""
    return warehouse.load(
        "provider_utilization",
        marts.provider_utilization(warehouse.read(ENCOUNTERS.staging_view)),
    )


def build_models(spark: SparkSession, warehouse: Warehouse) -> int:
    """Publish the staging views, then rebuild both marts and return their combined row count."""
    publish_staging_views(warehouse)
    return sum(
        map_concurrently(
            spark,
            (build_patient_summary, build_provider_utilization),
            lambda build: build(warehouse),
        )
    )
