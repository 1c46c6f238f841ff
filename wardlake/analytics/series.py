"""Vital sign time series: rolling baselines, episode detection, resampling and early warning scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from wardlake.functions.clinical import (
    VITAL_UNITS,
    in_celsius,
    is_abnormal,
    is_plausible,
    is_reading_of,
)
from wardlake.functions.columns import is_true, coalesce_zero
from wardlake.functions.times import truncate_to_hour, hours_between, add_hours
from wardlake.operators.ordered import sort_within_keys, last_non_null, lag
from wardlake.operators.sweep import sliding_window_sums

# National Early Warning Score 2 bands (Royal College of Physicians, 2017) for the four vital signs that the sites
# report, as (inclusive upper bound, points) pairs.
WARNING_BANDS = {
    "heart_rate": [(40, 3), (50, 1), (90, 0), (110, 1), (130, 2), (math.inf, 3)],
    "spo2": [(91, 3), (93, 2), (95, 1), (math.inf, 0)],
    "temperature": [(35, 3), (36, 1), (38, 0), (39, 1), (math.inf, 2)],
    "resp_rate": [(8, 3), (11, 1), (20, 0), (24, 2), (math.inf, 3)],
}
# A single vital sign with this many points triggers an alert regardless of the total score.
RED_POINTS = 3


def _filter_valid_readings(observations: DataFrame) -> DataFrame:
    return observations.where(is_plausible() & isnotnull("effective_time"))


def vitals_rolling_baseline(
    observations: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Return each plausible reading with its series' count and mean over the strictly preceding ``window_hours``."""
    series_keys = ["patient_id", "observation_code", "unit"]
    readings = (
        _filter_valid_readings(observations)
        .dropna(subset=series_keys)
        .selectExpr(
            *series_keys,
            "observation_id AS id",
            "effective_time AS instant",
            "observation_value",
        )
    )
    baselines = sliding_window_sums(
        readings,
        series_keys,
        after=col("instant"),
        through=add_hours("instant", window_hours),
        baseline_count=lit(1),
        total=col("observation_value").cast("decimal(18, 15)"),
    )
    return baselines.select(
        col("id").alias("observation_id"),
        "observation_value",
        "baseline_count",
        try_divide(col("total").cast("double"), "baseline_count").alias(
            "baseline_mean"
        ),
    )


def sustained_high_heart_rate(
    observations: DataFrame, min_readings: int = 3, max_gap_hours: int = 6
) -> DataFrame:
    """Detect episodes of consecutive high heart rate readings, each within ``max_gap_hours`` of the previous one."""
    readings = (
        _filter_valid_readings(observations)
        .where(is_reading_of("heart_rate"))
        .select(
            "patient_id",
            "effective_time",
            "observation_id",
            "observation_value",
            is_abnormal().alias("is_high"),
        )
    )
    is_same_episode = is_true(
        col("effective_time") <= add_hours("previous_high", max_gap_hours)
    )
    episodes = (
        sort_within_keys(readings, ["patient_id"], ["effective_time", "observation_id"])
        .scan(previous_high=lag(when(col("is_high"), col("effective_time"))))
        .where("is_high")
        .scan(
            first_observation_id=last_non_null(
                when(~is_same_episode, col("observation_id"))
            )
        )
    )
    return (
        episodes.rows.groupBy("first_observation_id", "patient_id")
        .agg(
            F.min("effective_time").alias("started_at"),
            F.max("effective_time").alias("ended_at"),
            count("*").alias("readings"),
            F.max("observation_value").alias("peak_value"),
        )
        .where(col("readings") >= min_readings)
    )


def hourly_heart_rate_series(
    observations: DataFrame, max_stale_hours: int = 4
) -> DataFrame:
    """Compute hourly mean heart rate per encounter, forward-filling gaps for up to ``max_stale_hours``."""
    hourly = (
        _filter_valid_readings(observations)
        .where(is_reading_of("heart_rate") & isnotnull("encounter_id"))
        .groupBy("encounter_id", truncate_to_hour("effective_time").alias("hour"))
        .agg(count("*").alias("readings"), avg("observation_value").alias("heart_rate"))
    )
    # Pre-aggregation limits the window to one row per hour, regardless of how many readings an encounter has.
    next_hour = lead("hour").over(Window.partitionBy("encounter_id").orderBy("hour"))
    return (
        hourly.withColumn(
            "empty_hours",
            coalesce_zero(hours_between("hour", next_hour).cast("int") - 1),
        )
        .withColumn(
            "hours_stale",
            explode(sequence(lit(0), least("empty_hours", lit(max_stale_hours)))),
        )
        .select(
            "encounter_id",
            add_hours("hour", col("hours_stale")).alias("hour_start"),
            when(col("hours_stale") == 0, col("readings"))
            .otherwise(0)
            .alias("readings"),
            "heart_rate",
            "hours_stale",
        )
    )


def early_warning_scores(
    observations: DataFrame, alert_score: int = 5, lookback_hours: int = 4
) -> DataFrame:
    """Compute the peak and latest early warning scores and the first alert time for each encounter.

    The score is evaluated at each measurement time by summing the points of each vital sign's latest reading within
    ``lookback_hours``; timestamp ties use the highest points. Blood pressure, consciousness and oxygen therapy are
    not in the source data, so this is a lower bound on the full score. Temperatures are converted to Celsius before
    scoring. An alert is triggered by a total of at least ``alert_score`` or by a single reading in a red band.
    """
    assessments = (
        _filter_valid_readings(observations)
        .where("encounter_id IS NOT NULL AND observation_value > 0")
        .groupBy("encounter_id", "effective_time")
        .agg(*(F.max(_warning_points(code)).alias(code) for code in WARNING_BANDS))
        .dropna(how="all", subset=list(WARNING_BANDS))
    )
    valid_until = add_hours("effective_time", lookback_hours).alias("until")
    latest = {
        f"latest_{code}": last_non_null(
            when(isnotnull(code), struct(col(code).alias("points"), valid_until))
        )
        for code in WARNING_BANDS
    }
    time = col("effective_time")
    score = col("score")
    is_red_band = greatest(*WARNING_BANDS) == RED_POINTS
    valid_points = (
        when(time <= col(f"{name}.until"), col(f"{name}.points")).otherwise(0)
        for name in latest
    )
    return (
        sort_within_keys(assessments, ["encounter_id"], ["effective_time"])
        .scan(**latest)
        .rows.withColumn("score", sum(valid_points))
        .groupBy("encounter_id")
        .agg(
            count("*").alias("assessments"),
            F.max(score).alias("peak_score"),
            max_by(score, time).alias("last_score"),
            F.min(when((score >= alert_score) | is_red_band, time)).alias(
                "first_alert_at"
            ),
        )
    )


def _warning_points(code: str) -> Column:
    value = when(col("unit") == VITAL_UNITS[code], col("observation_value"))
    if code == "temperature":
        value = in_celsius()
    band_points = (
        when(value <= upper_bound, points)
        for upper_bound, points in WARNING_BANDS[code]
    )
    return when(is_reading_of(code), coalesce(*band_points))
