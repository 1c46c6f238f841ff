"""Predict length of stay at admission using linear regression on log-transformed hours."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, exp, hour, log, weekday

from wardlake.functions.clinical import stay_hours
from wardlake.functions.times import truncate_to_date
from wardlake.models.features import (
    AGE_FEATURES,
    normalize_category,
    fit_and_save,
    with_age,
    with_split,
)

_FEATURE_COLUMNS = (
    *AGE_FEATURES,
    "type_name",
    "unit_name",
    "type_in_unit",
    "weekend",
    "night",
)


def admission_features(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Build admission-time features for each admitted encounter, plus ``actual_hours`` for completed stays."""
    encounter_type = normalize_category("encounter_type")
    unit = normalize_category("hospital_unit")
    return with_age(encounters.where("admit_time IS NOT NULL"), patients).select(
        "encounter_id",
        "discharge_time",
        stay_hours().alias("actual_hours"),
        *AGE_FEATURES,
        encounter_type.alias("type_name"),
        unit.alias("unit_name"),
        concat_ws("/", encounter_type, unit).alias("type_in_unit"),
        (weekday(truncate_to_date("admit_time")) >= 5).cast("int").alias("weekend"),
        (~hour("admit_time").between(6, 21)).cast("int").alias("night"),
    )


def train(features: DataFrame, path: str) -> PipelineModel:
    """Fit the model on completed stays in a single pass and save it."""
    train_df = features.withColumn("label", log("actual_hours"))
    regression = GeneralizedLinearRegression(family="gaussian", regParam=0.002)
    return fit_and_save(
        train_df, _FEATURE_COLUMNS, regression, path, neutral_label=math.log(24)
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_hours``. Rounding removes floating-point noise caused by task completion order."""
    return model.transform(features).select(
        *features.columns, exp(F.round("prediction", 5)).alias("predicted_hours")
    )


def backtest(features: DataFrame, path: str, train_before: datetime) -> DataFrame:
    """Train on stays discharged before ``train_before`` and score all completed stays."""
    stays = with_split(features.where("actual_hours > 0"), train_before)
    model = train(stays.where("split = 'train'"), path)
    return score(model, stays).select(
        "encounter_id", "split", "actual_hours", "predicted_hours"
    )
