"""Integrity checks for rows that pass cleaning but violate a business rule or conflict with other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from wardlake.entities import ENCOUNTERS, OBSERVATIONS, Entity
from wardlake.functions.clinical import is_abnormal
from wardlake.functions.columns import is_true, labels_where
from wardlake.functions.times import hours_between, start_of_day
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import sort_within_keys, preceding_max
from wardlake.plans.resources import read_documents
from wardlake.sources.scratch import checkpoint


def abnormal_flag_disagreements(observations: DataFrame) -> DataFrame:
    """Return observations whose source flag is null or contradicts the rule that only a high heart rate is abnormal."""
    output_columns = (
        "observation_id",
        "patient_id",
        "observation_code",
        "observation_value",
        "abnormal_flag",
    )
    flagged_df = observations.select(*output_columns, is_abnormal().alias("rule_flag"))
    return flagged_df.where(~equal_null("abnormal_flag", "rule_flag"))


def orphan_references(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return foreign keys with no parent row, with the count and time range of the referencing rows.

    References are aggregated before the join, so each id is joined only once.
    """

    def find_orphans(
        entity: Entity, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        return (
            child_df.where(isnotnull(foreign_key))
            .groupBy(
                lit(f"{entity.name}.{foreign_key}").alias("relation"),
                col(foreign_key).alias("missing_id"),
            )
            .agg(
                count("*").alias("orphan_rows"),
                F.min(entity.time_column).alias("first_time"),
                F.max(entity.time_column).alias("last_time"),
            )
            .join(parent_df, col("missing_id") == col(foreign_key), "left_anti")
        )

    return (
        find_orphans(ENCOUNTERS, encounters, "patient_id", patients)
        .union(find_orphans(OBSERVATIONS, observations, "patient_id", patients))
        .union(find_orphans(OBSERVATIONS, observations, "encounter_id", encounters))
    )


def stay_time_violations(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return encounters that end before they start, start before the patient's birth, or overlap an earlier stay."""
    stays = checkpoint(
        encounters.select("encounter_id", "patient_id", "admit_time", "discharge_time")
    )

    def find_violations(
        label: str, df: DataFrame, earlier: str, later: str
    ) -> DataFrame:
        return df.where(col(earlier) < col(later)).select(
            "encounter_id",
            lit(label).alias("problem"),
            "patient_id",
            hours_between(earlier, later).alias("hours_off"),
        )

    births_df = patients.select(
        "patient_id", start_of_day("birth_date").alias("born_at")
    )
    with_births_df = salted_join(
        stays.rows, births_df, ["patient_id"], spread_by=["encounter_id"]
    )
    sorted_stays = sort_within_keys(
        stays, ["patient_id"], ["admit_time", "encounter_id"]
    ).where("admit_time < discharge_time")
    with_prior_discharge_df = sorted_stays.scan(
        occupied_until=preceding_max("discharge_time")
    ).rows
    return (
        find_violations("reversed", stays.rows, "discharge_time", "admit_time")
        .union(find_violations("before_birth", with_births_df, "admit_time", "born_at"))
        .union(
            find_violations(
                "overlap", with_prior_discharge_df, "admit_time", "occupied_until"
            )
        )
    )


def observation_encounter_mismatches(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return observations whose patient differs from their encounter's, or whose time falls outside the stay."""
    linked_observations_df = observations.where("encounter_id IS NOT NULL")
    stays_df = encounters.withColumnRenamed("patient_id", "encounter_patient_id")
    return (
        salted_join(
            linked_observations_df,
            stays_df,
            ["encounter_id"],
            spread_by=["observation_id"],
        )
        .select(
            "observation_id",
            "encounter_id",
            "patient_id",
            "encounter_patient_id",
            (col("patient_id") != col("encounter_patient_id")).alias("wrong_patient"),
            is_true(col("effective_time") < col("admit_time")).alias("before_admit"),
            is_true(col("effective_time") > col("discharge_time")).alias(
                "after_discharge"
            ),
        )
        .where("wrong_patient OR before_admit OR after_discharge")
    )


def resource_problems(documents: DataFrame) -> DataFrame:
    """Validate JSON documents as Patient resources and return one row per document and validation error."""

    def is_missing(name: str) -> Column:
        return ~is_true(col(name) != "")

    field_errors = labels_where(
        no_id=is_missing("patient_id"),
        no_name=is_missing("given_name") | is_missing("family_name"),
        bad_gender=~is_true(col("gender").isin("male", "female")),
        bad_birth_date=isnull("birth_date"),
        no_city=is_missing("city"),
    )
    errors = (
        when(~col("is_object"), lit(["not_json"]))
        .when(~col("resource_type").eqNullSafe("Patient"), lit(["not_patient"]))
        .otherwise(field_errors)
    )
    return read_documents(documents).select(
        "document_id", explode(errors).alias("problem"), "file_name"
    )
