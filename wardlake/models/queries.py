"""Entry points that fit and evaluate the models on a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics.vitals import encounter_vitals
from wardlake.entities import ENCOUNTERS, ENTITIES, OBSERVATIONS, PATIENTS
from wardlake.models import forecast, length_of_stay, outliers, readmission, segments
from wardlake.plans.inputs import silver_rows, silver_tables
from wardlake.plans.marts import patient_summary
from wardlake.sources.scratch import scratch_path


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2026, 4, 1),
    known_before: datetime = datetime(2026, 6, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the readmission risk model, then score the training and test sets.

    The risk score identifies patients who need follow-up care. Stays discharged before ``train_before`` form the
    training set. Later stays discharged before ``known_before``, whose outcomes are also known, form the test set.
    """
    features = readmission.discharge_features(
        *silver_tables(spark, data_dir, *ENTITIES)
    )
    return readmission.backtest(
        features, model_path or scratch_path(spark, "model"), train_before, known_before
    )


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2026, 5, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the length-of-stay model, then score all completed stays.

    Predictions support bed planning at admission and use the encounter type, unit, admission time and patient age.
    Stays discharged before ``train_before`` form the training set, and later stays form the test set.
    """
    features = length_of_stay.admission_features(
        *silver_tables(spark, data_dir, PATIENTS, ENCOUNTERS)
    )
    return length_of_stay.backtest(
        features, model_path or scratch_path(spark, "model"), train_before
    )


def patient_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster patients into five segments by care utilization and abnormal readings.

    Each patient is assigned a segment from 0 (lowest utilization) to 4 (highest), for targeting care programmes.
    """
    return segments.patient_segments(
        patient_summary(*silver_tables(spark, data_dir, *ENTITIES)), seed=seed
    )


def admissions_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 1)
) -> DataFrame:
    """Forecast each unit's daily admissions two weeks ahead, alongside the actual counts.

    The forecast uses only admissions before ``start``. The mean of the preceding 28 days is included as a baseline
    for comparison.
    """
    return forecast.admissions_forecast(silver_rows(spark, data_dir, ENCOUNTERS), start)


def vital_outlier_scores(
    spark: SparkSession, data_dir: str, threshold: float = outliers.OUTLIER_THRESHOLD
) -> DataFrame:
    """Estimate the mean and covariance of the four vital signs and compute an outlier score per encounter.

    Values that are individually normal can be anomalous in combination. Encounters with all four vital signs are scored
    by their squared Mahalanobis distance from the mean and flagged as outliers above ``threshold``.
    """
    vitals = encounter_vitals(*silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS))
    return outliers.vital_outlier_scores(vitals, threshold)
