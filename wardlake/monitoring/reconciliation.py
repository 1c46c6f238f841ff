"""Row count reconciliation from the ingestion log through the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    trim,
    when,
)

from wardlake.entities import PATIENTS, Entity
from wardlake.functions.columns import coalesce_zero
from wardlake.monitoring.feeds import ingested_csv_files
from wardlake.operators.ranking import first_per_key
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.silver import has_ids
from wardlake.sources.lake import Lake

_LAYER_COUNTS = (
    "bronze_rows",
    "without_ids",
    "surplus_versions",
    "silver_rows",
    "of_unknown_patients",
    "gold_rows",
)


def reconcile_ingestion_log(
    log_df: DataFrame, bronze_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Compare each CSV file's latest logged row count with its row count in bronze."""
    latest = first_per_key(
        ingested_csv_files(log_df), ["file_name"], [desc("landed_at"), desc("id")]
    )
    files = reduce(
        DataFrame.union,
        (df.selectExpr("source_file AS file_name") for df in bronze_dfs),
    )
    logged_count = col("row_count").cast("bigint")
    bronze_count = coalesce_zero("count")
    outcome = (
        when(isnull("id"), "not_logged")
        .when(logged_count.isNull(), "no_count")
        .when(logged_count == bronze_count, "match")
        .otherwise("mismatch")
    )
    return latest.join(files.groupBy("file_name").count(), "file_name", "full").select(
        "file_name",
        logged_count.alias("logged_rows"),
        bronze_count.alias("bronze_rows"),
        outcome.alias("outcome"),
    )


def reconcile_layers(bronze_dfs: Mapping[Entity, DataFrame], lake: Lake) -> DataFrame:
    """Count each entity's rows in bronze, silver and gold, and the rows intentionally dropped between layers.

    Each layer is counted independently, so a stale or corrupt table is reported as not ``balanced``.
    """
    patients = lake.silver(PATIENTS).read()
    gold = PATIENT_360.table(lake).read()
    known_ids = patients.select("patient_id", lit(True).alias("known"))

    def count_layer_rows(entity: Entity) -> list[DataFrame]:
        valid_id = when(has_ids(entity), trim(entity.key))
        bronze_counts = bronze_dfs[entity].select(
            count("*").alias("bronze_rows"),
            count_if(valid_id.isNull()).alias("without_ids"),
            (count(valid_id) - count_distinct(valid_id)).alias("surplus_versions"),
        )
        per_patient = (
            lake.silver(entity)
            .read()
            .groupBy("patient_id")
            .count()
            .join(known_ids, "patient_id", "left")
        )
        silver_counts = per_patient.select(
            F.sum("count").alias("silver_rows"),
            F.sum(when(isnull("known"), col("count"))).alias("of_unknown_patients"),
        )
        gold_count = count("*") if entity is PATIENTS else F.sum(f"total_{entity.name}")
        layers = (
            bronze_counts,
            silver_counts,
            gold.select(gold_count.alias("gold_rows")),
        )
        return [layer.withColumn("entity", lit(entity.name)) for layer in layers]

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(
            union_by_name,
            (layer for entity in bronze_dfs for layer in count_layer_rows(entity)),
        )
        .groupBy("entity")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in _LAYER_COUNTS))
        .withColumn(
            "balanced",
            expr("bronze_rows - without_ids - surplus_versions = silver_rows")
            & expr("silver_rows - of_unknown_patients = gold_rows"),
        )
    )
