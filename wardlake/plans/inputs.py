"""Read query inputs from a data folder, which is either a set of Parquet datasets or the root of a lake.

For a lake, inputs come from its stored bronze, silver and audit tables, so reports do not repeat the cleaning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import ENTITIES, Entity
from wardlake.plans.deliveries import bronze_texts
from wardlake.plans.run_log import read_run_log
from wardlake.plans.silver import clean, read_bronze
from wardlake.sources.datasets import read_dataset
from wardlake.sources.lake import Lake

_LAKE_DATASET_READERS: dict[str, Callable[[Lake], DataFrame]] = {
    "landing_files": bronze_texts,
    "ingestion_log": lambda lake: lake.ingestion_log().read(),
    "raw_file_registry": lambda lake: lake.file_registry().read(),
    "job_runs": read_run_log,
}


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load landing files, documents, audit rows or quality rules, with at least the columns in ``SCHEMAS``."""
    lake = Lake(spark, data_dir)
    if name in _LAKE_DATASET_READERS and lake.exists():
        return _LAKE_DATASET_READERS[name](lake)
    return read_dataset(spark, data_dir, name)


def raw_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Return all raw rows of an entity as strings, with their source file and landing time."""
    lake = Lake(spark, data_dir)
    return (
        read_bronze(lake, entity)
        if lake.exists()
        else read_dataset(spark, data_dir, f"raw_{entity.name}")
    )


def raw_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Return ``raw_rows`` for all three entities, keyed by entity."""
    return {entity: raw_rows(spark, data_dir, entity) for entity in ENTITIES}


def silver_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's silver table if it exists; otherwise clean its raw rows on the fly."""
    silver_table = Lake(spark, data_dir).silver(entity)
    return (
        silver_table.read()
        if silver_table.exists()
        else clean(raw_rows(spark, data_dir, entity), entity)
    )


def silver_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Return ``silver_rows`` for each of the given entities."""
    return [silver_rows(spark, data_dir, entity) for entity in entities]
