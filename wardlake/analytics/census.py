"""Daily occupancy of hospital units.

Each stay is modelled as two occupancy deltas (+1 at admission, -1 at discharge), so its processing cost does not
depend on its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from wardlake.functions.columns import coalesce_zero, sum_where
from wardlake.functions.times import truncate_to_date, start_of_day, seconds_between
from wardlake.operators.ordered import sort_within_keys, running_sum


def unit_daily_census(encounters: DataFrame) -> DataFrame:
    """Compute daily admissions, discharges, midnight census, peak occupancy and occupied hours for each unit."""
    unit_window = Window.partitionBy("hospital_unit").orderBy("day")
    # Forward-fill days without admissions or discharges by exploding the preceding active day.
    daily = (
        _daily_occupancy_changes(encounters)
        .withColumn("closing", F.sum("change").over(unit_window))
        .withColumn(
            "quiet_days",
            coalesce_zero(datediff(lead("day").over(unit_window), "day") - 1),
        )
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days")))
    )
    is_gap_day = col("days_later") > 0
    admissions = col("admissions")
    net_change = col("change")
    closing_census = col("closing")
    midnight_census = closing_census - net_change + col("change_at_midnight")
    occupied_hours = (closing_census - net_change) * 24 + col("change_in_seconds").cast(
        "double"
    ) / 3600
    return daily.select(
        "hospital_unit",
        date_add("day", "days_later").alias("census_day"),
        when(is_gap_day, 0).otherwise(admissions).alias("admissions"),
        when(is_gap_day, 0).otherwise(admissions - net_change).alias("discharges"),
        when(is_gap_day, closing_census)
        .otherwise(midnight_census)
        .alias("midnight_census"),
        when(is_gap_day, closing_census)
        .otherwise(greatest(midnight_census, "peak"))
        .alias("peak_census"),
        when(is_gap_day, closing_census * 24)
        .otherwise(occupied_hours)
        .alias("occupied_hours"),
    )


def _daily_occupancy_changes(encounters: DataFrame) -> DataFrame:
    """Aggregate occupancy deltas by unit for each day with an admission or discharge."""
    change = col("change")
    deltas = (
        encounters.where("hospital_unit IS NOT NULL AND admit_time < discharge_time")
        .selectExpr(
            "hospital_unit",
            "stack(2, admit_time, 1, discharge_time, -1) AS (instant, change)",
        )
        .groupBy("hospital_unit", "instant")
        .agg(count_if(change > 0).alias("admissions"), F.sum(change).alias("change"))
    )
    occupancy = (
        sort_within_keys(deltas, ["hospital_unit"], ["instant"])
        .scan(present=running_sum(change))
        .rows
    )
    seconds_to_midnight = seconds_between("instant", start_of_day(date_add("day", 1)))
    return (
        occupancy.withColumn("day", truncate_to_date("instant"))
        .groupBy("hospital_unit", "day")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum(change).alias("change"),
            sum_where(col("instant") == start_of_day("day"), change).alias(
                "change_at_midnight"
            ),
            F.sum(change * seconds_to_midnight).alias("change_in_seconds"),
            F.max("present").alias("peak"),
        )
    )
