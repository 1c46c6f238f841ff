"""SCD Type 2 history of patient demographics, with point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, struct, when

from wardlake.entities import PATIENTS
from wardlake.operators.ordered import lead, sort_within_keys, row_number, lag
from wardlake.operators.ranking import first_per_key
from wardlake.operators.sweep import asof_join_backward
from wardlake.plans.silver import parse_rows_with_ids, precedence
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table

_SCHEMA = {
    "patient_id": "string",
    "version": "int",
    **PATIENTS.schema,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def history_table(lake: Lake) -> Table:
    """Return the silver patient history table."""
    return lake.table("silver/patient_history", _SCHEMA, ["patient_id"])


def patient_history(raw_patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension, starting a new version whenever a delivery changes a patient's attributes."""
    attributes = struct(*PATIENTS.attributes)
    parsed = parse_rows_with_ids(raw_patients.drop("source_file"), PATIENTS)
    deduplicated = first_per_key(
        parsed, ["patient_id", "landed_at"], precedence(PATIENTS)
    )
    versions = (
        sort_within_keys(deduplicated, ["patient_id"], ["landed_at"])
        .scan(last_content=lag(attributes))
        .where(~equal_null(attributes, "last_content"))
        .scan(version=row_number(), valid_to=lead("landed_at"))
    )
    return versions.rows.select(
        "patient_id",
        col("version").cast("int"),
        *PATIENTS.attributes,
        col("landed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def encounters_with_patient_as_of(
    encounters: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each encounter to the patient's demographics as of admission.

    Registrations arrive late, so the first version also applies to any time before its ``valid_from``.
    """
    admissions = encounters.selectExpr(
        "patient_id", "admit_time AS instant", "encounter_id AS id"
    )
    versions = history.select(
        "patient_id",
        when(col("version") > 1, col("valid_from")).alias("instant"),
        col("version").cast("string").alias("id"),
        struct("version", "family_name", "city", "source_system").alias("payload"),
    )
    return (
        asof_join_backward(admissions, versions, ["patient_id"])
        .withColumn("as_of", when(isnotnull("instant"), col("found")))
        .selectExpr(
            "id AS encounter_id", "patient_id", "instant AS admit_time", "as_of.*"
        )
    )
