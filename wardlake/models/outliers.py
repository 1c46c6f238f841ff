"""Detect multivariate outliers in encounter vital signs using the squared Mahalanobis distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from wardlake.sources.scratch import checkpoint

VITALS = ("avg_heart_rate", "min_spo2", "max_temperature", "avg_resp_rate")

# The 99.9% quantile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# Relative tolerance below which variation is treated as floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def vital_outlier_scores(
    encounter_vitals: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score the encounters that have all four vital signs. Scores are null if the covariance matrix is singular."""
    complete_cases = checkpoint(
        encounter_vitals.select("encounter_id", *VITALS).dropna(subset=VITALS),
        mean=array(*map(avg, VITALS)),
        covariance=array(*(covar_pop(a, b) for a in VITALS for b in VITALS)),
    )
    score = None
    if complete_cases.count > len(VITALS):
        covariance = np.reshape(complete_cases.metrics["covariance"], (len(VITALS), -1))
        score = _squared_mahalanobis_distance(
            np.array(complete_cases.metrics["mean"]), covariance
        )
    scored = complete_cases.rows.select(
        "encounter_id", lit(score).cast("double").alias("score")
    )
    return scored.withColumn("is_outlier", col("score") > threshold)


def _squared_mahalanobis_distance(
    mean: np.ndarray, covariance: np.ndarray
) -> Column | None:
    """Compute the distance as a sum of squared whitened components, so rounding error cannot make it negative."""
    stddev = np.sqrt(np.diag(covariance))
    if (stddev <= _SINGULARITY_TOLERANCE * np.abs(mean)).any():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues[0] <= _SINGULARITY_TOLERANCE * eigenvalues[-1]:
        return None
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddev
    centred = [col(name) - col_mean for name, col_mean in zip(VITALS, mean.tolist())]
    components = (
        sum(value * weight for value, weight in zip(centred, axis))
        for axis in whitening.tolist()
    )
    return sum(component**2 for component in components)
