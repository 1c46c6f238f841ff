"""Vital sign analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    stack,
    struct,
    when,
)

from wardlake.functions.clinical import (
    in_celsius,
    is_completed_stay,
    is_plausible,
    is_reading_of,
)
from wardlake.functions.times import age_decade
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import preceding_max, running_sum
from wardlake.operators.ranking import top_n_per_key
from wardlake.operators.sweep import AFTER_PROBES, BEFORE_PROBES, sweep
from wardlake.sources.scratch import checkpoint


def standardize_temperatures(observations: DataFrame) -> DataFrame:
    """Return temperature readings with their values converted to degrees Celsius."""
    return observations.where(is_reading_of("temperature")).select(
        "observation_id",
        "patient_id",
        "observation_value",
        "unit",
        in_celsius().alias("celsius"),
    )


def encounter_vitals(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate plausible readings of the four vital signs to one row per encounter."""

    def plausible_value(code: str, unit: str | None = None) -> Column:
        return when(
            is_reading_of(code, unit) & is_plausible(), col("observation_value")
        )

    vitals = observations.groupBy("encounter_id").agg(
        count("*").alias("observation_count"),
        count_if("abnormal_flag").alias("abnormal_count"),
        avg(plausible_value("heart_rate")).alias("avg_heart_rate"),
        F.min(plausible_value("spo2")).alias("min_spo2"),
        F.max(plausible_value("temperature", "C")).alias("max_temperature"),
        avg(plausible_value("resp_rate")).alias("avg_resp_rate"),
    )
    joined = encounters.select("encounter_id", "patient_id").join(
        vitals, "encounter_id", "left"
    )
    return joined.fillna(0, ["observation_count", "abnormal_count"])


def latest_vitals(observations: DataFrame) -> DataFrame:
    """Return the latest and previous readings for each patient and vital sign."""
    series_keys = ["patient_id", "observation_code"]
    readings = observations.dropna(
        subset=["observation_code", "observation_value", "effective_time"]
    )

    def reading_at_rank(rank: int) -> Column:
        reading = struct(
            "observation_id", "effective_time", "observation_value", "unit"
        )
        return F.max(when(col("place") == rank, reading))

    return (
        top_n_per_key(
            readings, series_keys, [desc("effective_time"), desc("observation_id")], 2
        )
        .groupBy(*series_keys)
        .agg(reading_at_rank(1).alias("latest"), reading_at_rank(2).alias("prior"))
        .join(
            readings.groupBy(*series_keys).agg(count("*").alias("readings")),
            series_keys,
        )
        .select(
            *series_keys,
            "readings",
            "latest.*",
            col("prior.effective_time").alias("previous_time"),
            col("prior.observation_value").alias("previous_value"),
        )
    )


def attribute_unlinked_observations(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Match observations without a known encounter to a completed stay by patient and time.

    The running count of admissions minus discharges is the candidate count. If it is 1, the match is the stay with the
    latest discharge time among those already started.
    """
    stays = checkpoint(
        encounters.select("encounter_id", "patient_id", "admit_time", "discharge_time")
    )
    encounter_ids = stays.derive(stays.rows.select("encounter_id"))
    unlinked = salted_join(
        observations,
        encounter_ids,
        ["encounter_id"],
        "left_anti",
        spread_by=["observation_id"],
    )
    admission = "admit_time", lit(BEFORE_PROBES), lit(1)
    discharge = "discharge_time", lit(AFTER_PROBES), lit(-1)
    stay_events = stays.rows.where(is_completed_stay()).select(
        "patient_id",
        col("encounter_id").alias("id"),
        struct("discharge_time", "encounter_id").alias("stay"),
        stack(lit(2), *admission, *discharge).alias("instant", "phase", "change"),
    )
    return sweep(
        unlinked.selectExpr(
            "patient_id", "effective_time AS instant", "observation_id AS id"
        ),
        stay_events,
        ["patient_id"],
        candidate_count=running_sum("change"),
        ends_last=preceding_max("stay"),
    ).select(
        col("id").alias("observation_id"),
        "patient_id",
        "candidate_count",
        when(col("candidate_count") == 1, col("ends_last.encounter_id")).alias(
            "matched_encounter_id"
        ),
    )


def abnormal_rate_by_demographics(
    patients: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the abnormal reading rate by vital sign, gender and age decade at the time of the reading."""
    demographics = checkpoint(patients.select("patient_id", "gender", "birth_date"))
    decade = age_decade("birth_date", "effective_time")
    return (
        salted_join(
            observations, demographics, ["patient_id"], spread_by=["observation_id"]
        )
        .groupBy("observation_code", "gender", decade.alias("age_decade"))
        .agg(
            count("*").alias("observations"),
            count_distinct("patient_id").alias("patients"),
            count_if("abnormal_flag").alias("abnormal_observations"),
            avg(col("abnormal_flag").cast("int")).alias("abnormal_rate"),
        )
    )
