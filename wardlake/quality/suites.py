"""Expectation suites for the warehouse's silver tables and their downstream models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, col, inline, lit, struct, when

from wardlake.entities import ENTITIES, Entity
from wardlake.functions.clinical import PLAUSIBLE_MAX, PLAUSIBLE_MIN
from wardlake.quality.expectations import (
    Between,
    Expectation,
    NotNull,
    RowCount,
    TimeOrder,
    Unique,
    evaluate,
)
from wardlake.sources.scratch import checkpoint
from wardlake.sources.warehouse import Warehouse

Suites = Mapping[str, Sequence[Expectation]]


def primary_key(column: str) -> list[Expectation]:
    """Return the not-null and uniqueness expectations for a primary key column."""
    return [NotNull(column), Unique(column)]


SILVER_SUITES: Suites = {
    "silver_patients": [*primary_key("patient_id"), RowCount(1, 10_000_000)],
    "silver_encounters": [
        *primary_key("encounter_id"),
        NotNull("patient_id"),
        NotNull("provider_id"),
        TimeOrder("admit_time", "discharge_time"),
    ],
    "silver_observations": [
        *primary_key("observation_id"),
        NotNull("patient_id"),
        Between("observation_value", PLAUSIBLE_MIN, PLAUSIBLE_MAX, mostly=0.99),
    ],
}

MODEL_TESTS: Suites = {
    "stg_patients": primary_key("patient_id"),
    "stg_encounters": [*primary_key("encounter_id"), NotNull("patient_id")],
    "stg_observations": [*primary_key("observation_id"), NotNull("patient_id")],
    "patient_summary": primary_key("patient_id"),
    "provider_utilization": [
        *primary_key("provider_id"),
        NotNull("total_encounters"),
        NotNull("total_patients_served"),
    ],
}


def run_suites(warehouse: Warehouse, suites: Suites) -> DataFrame:
    """Run each suite on its table or view and union the results. A failing suite does not stop the others."""
    reports = (
        evaluate(warehouse.read(name), dict(enumerate(suite))).withColumn(
            "table_name", lit(name)
        )
        for name, suite in suites.items()
    )
    return reduce(DataFrame.union, reports)


def validate_silver(warehouse: Warehouse, suites: Suites = SILVER_SUITES) -> DataFrame:
    """Return one result row per expectation, with ``gate_passed`` true only if all of them pass."""
    results = checkpoint(run_suites(warehouse, suites), passed=bool_and("success"))
    return results.rows.select(
        "table_name",
        "column_name",
        col("kind").alias("expectation"),
        when(col("kind") == Unique.kind, col("table_rows"))
        .otherwise(col("checked"))
        .alias("total"),
        "unexpected",
        "success",
        lit(results.metrics["passed"]).alias("gate_passed"),
    )


def check_models(warehouse: Warehouse, tests: Suites = MODEL_TESTS) -> DataFrame:
    """Run the declared tests on the staging views and marts, returning one row per test."""
    is_view = col("table_name").isin([entity.staging_view for entity in ENTITIES])
    return run_suites(warehouse, tests).select(
        col("table_name").alias("model_name"),
        "column_name",
        col("kind").alias("test_name"),
        when(is_view, "view").otherwise("table").alias("materialized"),
        col("table_rows").alias("model_rows"),
        col("findings").alias("failures"),
        col("success").alias("passed"),
    )


def failing_rows(
    silver_df: DataFrame, entity: Entity, suites: Suites = SILVER_SUITES
) -> DataFrame:
    """Return one row per silver record and violated expectation, for the care sites to correct.

    Only row-level checks are evaluated, which takes one scan and no shuffle. Cleaning already guarantees unique ids.
    """
    violations = (
        when(
            expectation.checks() & expectation.rejects(),
            struct(lit(expectation.column), lit(expectation.kind)),
        )
        for expectation in suites[entity.warehouse_table]
        if not isinstance(expectation, Unique)
    )
    return silver_df.select(
        col(entity.key).alias("record_id"),
        "patient_id",
        inline(array(*violations)).alias("column_name", "expectation"),
    ).where("expectation IS NOT NULL")
