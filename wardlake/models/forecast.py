"""Forecast daily admissions per unit as an exponentially smoothed weekly level times the unit's weekday profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    struct,
)

from wardlake.functions.columns import coalesce_zero, sum_where
from wardlake.functions.times import truncate_to_date
from wardlake.sources.scratch import checkpoint

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.8
# Prior strength, in admissions, for shrinking a unit's weekday profile towards the pooled profile of all units.
_PROFILE_PRIOR = 50
_BASELINE_DAYS = 28


def admissions_forecast(
    encounters: DataFrame, start: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using earlier admissions, alongside actuals and a constant baseline."""
    daily_counts = checkpoint(
        encounters.dropna(subset=["hospital_unit", "admit_time"])
        .groupBy(
            "hospital_unit",
            datediff(truncate_to_date("admit_time"), lit(start)).alias("day"),
        )
        .count()
    ).rows
    weekday = col("day") % 7
    prior = (
        _PROFILE_PRIOR * get("pooled.by_weekday", weekday) / col("pooled.admissions")
    )
    weekday_share = (get("by_weekday", weekday) + prior) / (
        col("admissions") + _PROFILE_PRIOR
    )
    return (
        _fit_units(daily_counts.where("day < 0"))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_counts, ["hospital_unit", "day"], "left")
        .select(
            "hospital_unit",
            date_add(lit(start), "day").alias("forecast_day"),
            coalesce_zero("count").alias("actual_admissions"),
            "baseline_admissions",
            (col("weekly_level") * weekday_share).alias("forecast_admissions"),
        )
    )


def _fit_units(history: DataFrame) -> DataFrame:
    """Fit all units in a single aggregation, since the model needs only a few sums per unit."""
    day, count = col("day"), col("count")
    profile_aggs = (
        F.sum(count).alias("admissions"),
        array(
            *(sum_where(pmod(day, lit(7)) == weekday, count) for weekday in range(7))
        ).alias("by_weekday"),
    )
    weeks_ago = floor((-1 - day) / 7)
    # Use decimal arithmetic so the sum does not depend on row order.
    weighted_sum = F.sum(
        count * F.pow(_WEEKLY_DECAY, weeks_ago).cast("decimal(13, 12)")
    )
    sum_of_weights = (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    unit_stats = history.groupBy("hospital_unit").agg(
        *profile_aggs,
        (weighted_sum / sum_of_weights).alias("weekly_level"),
        (sum_where(day >= -_BASELINE_DAYS, count) / _BASELINE_DAYS).alias(
            "baseline_admissions"
        ),
    )
    return unit_stats.withColumn(
        "pooled", history.select(struct(*profile_aggs)).scalar()
    )
