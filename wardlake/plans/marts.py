"""Transformations that derive the gold table and the marts from silver rows.

Encounters and observations are aggregated to one row per patient before being joined to patients. Map-side partial
aggregation reduces even the skewed placeholder patient key to a few rows before the shuffle, and the joins reuse
the aggregation's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from wardlake.functions.clinical import ENCOUNTER_TYPES, stay_hours


def patient_summary(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each patient's demographics, encounter count, first and last admission, and observation metrics.

    Rows with no matching patient are excluded. The average is computed across all observation codes and units.
    """
    visits = encounters.groupBy("patient_id").agg(
        count("*").alias("total_encounters"),
        F.min("admit_time").alias("first_admit_time"),
        F.max("admit_time").alias("last_admit_time"),
    )
    readings = observations.groupBy("patient_id").agg(
        count("*").alias("total_observations"),
        avg("observation_value").alias("avg_observation_value"),
        count_if("abnormal_flag").alias("abnormal_observation_count"),
    )
    return with_totals(patients, visits, readings)


def with_totals(
    patients: DataFrame, visits: DataFrame, readings: DataFrame
) -> DataFrame:
    """Left join patients to their encounter and observation aggregates, filling missing counts with 0."""
    joined = patients.join(visits, "patient_id", "left").join(
        readings, "patient_id", "left"
    )
    return joined.fillna(
        0, ["total_encounters", "total_observations", "abnormal_observation_count"]
    )


def patient_360(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build the gold patient table as a projection of ``patient_summary``. Spark prunes the dropped columns."""
    summary = patient_summary(patients, encounters, observations)
    return summary.drop(
        "first_admit_time", "last_admit_time", "abnormal_observation_count"
    )


def provider_utilization(encounters: DataFrame) -> DataFrame:
    """Return each provider's encounter counts (total and by type), distinct patients and average length of stay.

    Unlisted types count only toward the total. Stays that end before they start enter the average as negative values.
    """
    return (
        encounters.where("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_encounters"),
            count_distinct("patient_id").alias("total_patients_served"),
            *(
                count_if(col("encounter_type") == encounter_type).alias(
                    f"{encounter_type}_encounters"
                )
                for encounter_type in ENCOUNTER_TYPES
            ),
            avg(stay_hours()).alias("avg_length_of_stay_hours"),
        )
    )
