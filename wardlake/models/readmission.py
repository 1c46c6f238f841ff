"""Predict 30-day inpatient readmission risk using logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    isnull,
    log,
    log1p,
    when,
)

from wardlake.functions import clinical
from wardlake.functions.columns import is_true, coalesce_zero
from wardlake.functions.times import add_hours, time_literal
from wardlake.models.features import (
    AGE_FEATURES,
    normalize_category,
    fit_and_save,
    with_age,
    with_split,
)
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import next_non_null, running_sum
from wardlake.operators.sweep import sweep
from wardlake.sources.scratch import Materialized, checkpoint

# Normal value of each vital sign, imputed when a stay has no reading for it.
_NORMAL_VITALS = {"heart_rate": 80, "spo2": 97, "temperature": 37, "resp_rate": 16}

_STAY_FEATURES = (
    "unit_name",
    "log_hours",
    "log_stays",
    "log_visits",
    "log_abnormal",
    "unmonitored",
)
_FEATURE_COLUMNS = (*AGE_FEATURES, *_NORMAL_VITALS, *_STAY_FEATURES)


def discharge_features(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build features as of discharge and the ``readmitted`` label, one row per completed inpatient stay."""
    admitted = checkpoint(
        encounters.where("admit_time IS NOT NULL").drop("provider_id")
    )
    stays = admitted.derive(
        admitted.rows.where(clinical.is_inpatient() & clinical.is_completed_stay())
    )
    is_readmitted = col("next_stay") <= add_hours(
        "discharge_time", clinical.READMISSION_HOURS
    )
    return (
        with_age(_with_encounter_history(stays, admitted.rows), patients)
        .join(_vitals_until_discharge(stays, observations), "encounter_id", "left")
        .select(
            "encounter_id",
            "discharge_time",
            is_true(is_readmitted).alias("readmitted"),
            *AGE_FEATURES,
            *(
                coalesce_zero(col(code) - normal_value).alias(code)
                for code, normal_value in _NORMAL_VITALS.items()
            ),
            normalize_category("hospital_unit").alias("unit_name"),
            log1p(clinical.stay_hours()).alias("log_hours"),
            log("stays_so_far").alias("log_stays"),
            log1p("visits_so_far").alias("log_visits"),
            log1p(coalesce_zero("abnormal")).alias("log_abnormal"),
            isnull("abnormal").cast("int").alias("unmonitored"),
        )
    )


def _with_encounter_history(stays: Materialized, admitted: DataFrame) -> DataFrame:
    """Add the patient's inpatient and other visit counts as of each discharge, and the next inpatient admit time."""
    is_inpatient = col("inpatient")
    discharges = stays.rows.selectExpr(
        "*", "discharge_time AS instant", "encounter_id AS id"
    )
    admissions = admitted.withColumn("inpatient", is_true(clinical.is_inpatient()))
    return sweep(
        stays.derive(discharges),
        admissions.selectExpr(
            "patient_id", "admit_time AS instant", "encounter_id AS id", "inpatient"
        ),
        ["patient_id"],
        stays_so_far=running_sum(is_inpatient.cast("int")),
        visits_so_far=running_sum((~is_inpatient).cast("int")),
        next_stay=next_non_null(when(is_inpatient, col("instant"))),
    )


def _vitals_until_discharge(stays: Materialized, observations: DataFrame) -> DataFrame:
    value = col("observation_value")
    readings = observations.where(
        isnotnull("encounter_id") & clinical.is_plausible() & (value != 0)
    )
    discharges = stays.derive(stays.rows.select("encounter_id", "discharge_time"))
    means = (
        avg(when(clinical.is_reading_of(code, unit), value)).alias(code)
        for code, unit in clinical.VITAL_UNITS.items()
    )
    return (
        salted_join(
            readings, discharges, ["encounter_id"], spread_by=["observation_id"]
        )
        .where("effective_time <= discharge_time")
        .groupBy("encounter_id")
        .agg(*means, count_if("abnormal_flag").alias("abnormal"))
    )


def train(features: DataFrame, path: str) -> PipelineModel:
    """Fit the model on labelled stays and save it. Iteratively reweighted least squares needs only a few passes."""
    train_df = features.withColumn("label", col("readmitted").cast("double"))
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01)
    return fit_and_save(train_df, _FEATURE_COLUMNS, regression, path, neutral_label=0.5)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, rounded to six decimals to remove floating-point noise caused by task completion order."""
    return model.transform(features).select(
        *features.columns, F.round("prediction", 6).alias("risk")
    )


def backtest(
    features: DataFrame, path: str, train_before: datetime, known_before: datetime
) -> DataFrame:
    """Train on stays discharged before ``train_before`` and score all stays discharged before ``known_before``."""
    stays = with_split(
        features.where(col("discharge_time") < time_literal(known_before)), train_before
    )
    model = train(stays.where("split = 'train'"), path)
    return score(model, stays).select("encounter_id", "split", "readmitted", "risk")
