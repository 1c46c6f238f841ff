"""Export silver tables as CSV extracts in the same format that the sites deliver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import ENTITIES, Entity
from wardlake.functions.parsing import write_as
from wardlake.session import map_concurrently
from wardlake.sources.csv_files import read_csv, write_csv


def format_as_text(df: DataFrame, entity: Entity) -> DataFrame:
    """Format silver rows as text, with ISO dates and timestamps, and booleans as True or False."""
    return df.select(
        *(
            write_as(name, data_type).alias(name)
            for name, data_type in entity.schema.items()
        )
    )


def export_extracts(
    spark: SparkSession, read_silver: Callable[[Entity], DataFrame], folder: str
) -> None:
    """Write each entity's rows from ``read_silver`` as CSV, overwriting ``<folder>/<entity>``."""
    map_concurrently(
        spark,
        ENTITIES,
        lambda entity: write_csv(
            format_as_text(read_silver(entity), entity), f"{folder}/{entity.name}"
        ),
    )


def read_extract(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's CSV extract with all columns as strings."""
    return read_csv(spark, f"{folder}/{entity.name}", entity.text_schema)
