"""Scratch lakes and warehouses populated from a data directory, for running a job without modifying a real lake."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from wardlake.entities import ENTITIES, Entity
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.inputs import raw_rows, silver_rows
from wardlake.plans.silver import write_bronze_extract
from wardlake.plans.warehousing import load_rows
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.warehouse import CatalogWarehouse, Warehouse


def create_bronze_lake(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Lake:
    """Create a scratch lake with the raw rows as CSV in its bronze layer."""
    lake = Lake.scratch(spark)
    map_concurrently(
        spark,
        entities,
        lambda entity: write_bronze_extract(
            lake, entity, raw_rows(spark, data_dir, entity)
        ),
    )
    return lake


def create_silver_lake(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Lake:
    """Create a scratch lake with the cleaned rows in its silver layer."""
    lake = Lake.scratch(spark)
    map_concurrently(
        spark,
        entities,
        lambda entity: lake.silver(entity).replace(
            silver_rows(spark, data_dir, entity)
        ),
    )
    return lake


def get_or_create_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return the lake at ``data_dir`` if it has a gold patient table; otherwise build a scratch lake with one."""
    lake = Lake(spark, data_dir)
    if not PATIENT_360.table(lake).exists():
        lake = create_silver_lake(spark, data_dir)
        PATIENT_360.rebuild(lake)
    return lake


@contextmanager
def loaded_warehouse(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Iterator[Warehouse]:
    """Yield a scratch warehouse with the cleaned rows loaded into its silver tables."""
    with CatalogWarehouse.scratch(spark) as warehouse:
        load_rows(spark, warehouse, partial(silver_rows, spark, data_dir), entities)
        yield warehouse
