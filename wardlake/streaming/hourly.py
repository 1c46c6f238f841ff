"""Hourly aggregates per vital sign, updated incrementally from the observation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, try_divide

from wardlake.entities import OBSERVATIONS
from wardlake.functions.columns import coalesce_zero
from wardlake.functions.partitions import by_month
from wardlake.functions.times import follows_within, truncate_to_hour
from wardlake.plans.silver import parse_rows_with_ids
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table
from wardlake.streaming.running import run_available_now, foreach_batch_with_id


def hourly_vitals_table(lake: Lake) -> Table:
    """Return the table of counts and value ranges per hour, vital sign and unit."""
    keys = {
        "hour_start": "timestamp_ntz",
        "observation_code": "string",
        "unit": "string",
    }
    counts = {
        "readings": "bigint",
        "abnormal_readings": "bigint",
        "value_count": "bigint",
    }
    values = {
        "min_value": "double",
        "avg_value": "double",
        "max_value": "double",
        "value_sum": "double",
    }
    return lake.table(
        "gold/hourly_vitals",
        {**keys, **counts, **values},
        list(keys),
        by_month("hour_start"),
    )


def aggregate_hourly_vitals(
    lake: Lake, raw: DataFrame, max_delay_hours: int = 168
) -> None:
    """Keep ``hourly_vitals`` current, and send late and future-dated rows to ``quarantine/untimely_observations``.

    Lateness is judged per row against its own landing time. A watermark would judge it against the other rows,
    and one future-dated reading would make all the rest late. The table notes the last batch that it has taken in.
    """
    readings = parse_rows_with_ids(raw, OBSERVATIONS)
    # Readings with a null timestamp are excluded from both outputs.
    is_timely = follows_within("effective_time", "landed_at", max_delay_hours)
    table = hourly_vitals_table(lake).create()
    additive_cols = ("readings", "abnormal_readings", "value_count", "value_sum")
    update_exprs = {name: col(name) + col(f"previous.{name}") for name in additive_cols}
    update_exprs["avg_value"] = try_divide(
        update_exprs["value_sum"], update_exprs["value_count"]
    )
    update_exprs["min_value"] = least("min_value", "previous.min_value")
    update_exprs["max_value"] = greatest("max_value", "previous.max_value")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != table.note().get("batch"):
            table.merge(
                _aggregate_by_hour(batch_df), update_exprs, note={"batch": batch_id}
            )

    quarantine_writer = readings.where(~is_timely).writeStream.format("parquet")
    run_available_now(
        lake,
        hourly_vitals=foreach_batch_with_id(readings.where(is_timely), process_batch),
        untimely_observations=quarantine_writer.option(
            "path", lake.path("quarantine/untimely_observations")
        ),
    )


def _aggregate_by_hour(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        truncate_to_hour("effective_time").alias("hour_start"),
        "observation_code",
        "unit",
    ).agg(
        count("*").alias("readings"),
        count_if("abnormal_flag").alias("abnormal_readings"),
        count("observation_value").alias("value_count"),
        F.min("observation_value").alias("min_value"),
        avg("observation_value").alias("avg_value"),
        F.max("observation_value").alias("max_value"),
        coalesce_zero(F.sum("observation_value")).alias("value_sum"),
    )
