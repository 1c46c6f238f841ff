"""Approximate aggregates from bounded-size sketches, avoiding the shuffle cost of exact distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trim,
    unix_date,
    xxhash64,
)

from wardlake.functions.times import truncate_to_date, truncate_to_month
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14

_QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def _sketch_patients(grouped_encounters: GroupedData) -> DataFrame:
    """Count encounters and build a HyperLogLog sketch of patient ids for each group.

    Ids are hashed first because the sketch ignores empty strings.
    """
    patient_sketch = hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS)
    return grouped_encounters.agg(
        count("*").alias("encounters"), patient_sketch.alias("patients")
    )


def provider_month_sketches(lake: Lake) -> Table:
    """Return the gold table of encounter counts and HyperLogLog patient sketches per provider and month."""
    schema = {
        "provider_id": "string",
        "month_start": "date",
        "encounters": "bigint",
        "patients": "binary",
    }
    return lake.table(
        "gold/provider_month_sketches", schema, ["provider_id", "month_start"]
    )


def sketch_provider_months(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters into rows for the ``provider_month_sketches`` table."""
    valid_encounters = encounters.dropna(subset=["provider_id", "admit_time"])
    return _sketch_patients(
        valid_encounters.groupBy(
            "provider_id", truncate_to_month("admit_time").alias("month_start")
        )
    )


def patients_served(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per provider and month, per provider, per month and overall."""
    return sketches.cube("provider_id", "month_start").agg(
        F.sum("encounters").alias("encounters"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
    )


def rolling_active_patients(encounters: DataFrame) -> DataFrame:
    """Compute rolling 30-day encounter counts and distinct patient estimates for each unit and day with an admission.

    The window merges one sketch per day, which avoids exploding each encounter into its 30 overlapping windows.
    """
    valid_encounters = encounters.dropna(subset=["hospital_unit", "admit_time"])
    daily_sketches = _sketch_patients(
        valid_encounters.groupBy(
            "hospital_unit", truncate_to_date("admit_time").alias("admit_day")
        )
    )
    window_30d = (
        Window.partitionBy("hospital_unit")
        .orderBy(unix_date("admit_day"))
        .rangeBetween(-29, Window.currentRow)
    )
    return daily_sketches.select(
        "hospital_unit",
        "admit_day",
        F.sum("encounters").over(window_30d).alias("encounters_30d"),
        hll_sketch_estimate(hll_union_agg("patients").over(window_30d)).alias(
            "patients_30d_estimate"
        ),
    )


def vital_quantiles(observations: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each vital sign's median and central 95% range, with relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "observation_value", list(_QUANTILES.values()), accuracy
    )
    return (
        observations.where("observation_value IS NOT NULL")
        .groupBy("observation_code", "unit")
        .agg(
            count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def heavy_hitter_patients(
    raw_observations: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find patient ids that account for at least ``1 / inverse_support`` of raw observations.

    Typical causes are placeholder ids and stuck monitors. A patient's readings arrive together, so map-side
    aggregation produces few partial counts and exact counting is affordable.
    """
    counts = (
        raw_observations.where("patient_id != ''")
        .groupBy(trim("patient_id").alias("patient_id"))
        .count()
    )
    return (
        counts.withColumn("total_rows", counts.select(F.sum("count")).scalar())
        .where(col("count") * inverse_support >= col("total_rows"))
        .withColumnRenamed("count", "rows_estimate")
    )
