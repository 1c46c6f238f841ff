"""Join the observation and encounter streams to alert on abnormal readings within 24 hours of admission."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, date_add, explode

from wardlake.entities import ENCOUNTERS, OBSERVATIONS
from wardlake.functions.partitions import by_month, month_number
from wardlake.functions.times import truncate_to_date, add_hours
from wardlake.operators.joins import salted_join
from wardlake.plans.silver import parse_rows_with_ids
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import snapshot
from wardlake.sources.table import Table
from wardlake.streaming.running import run_available_now, foreach_batch

_ENCOUNTER_KEY_SCHEMA = {"encounter_id": "string", "patient_id": "string"}
_READING_SCHEMA = {
    "observation_id": "string",
    **_ENCOUNTER_KEY_SCHEMA,
    "effective_time": "timestamp_ntz",
}
_ADMISSION_SCHEMA = {
    **_ENCOUNTER_KEY_SCHEMA,
    "provider_id": "string",
    "admit_time": "timestamp_ntz",
}


def abnormal_alerts_table(lake: Lake) -> Table:
    """Return the alerts table, with one row per first-day abnormal reading and provider to notify."""
    schema = {
        "observation_id": "string",
        **_ENCOUNTER_KEY_SCHEMA,
        "provider_id": "string",
        "effective_time": "timestamp_ntz",
    }
    return lake.table(
        "gold/abnormal_alerts", schema, partition=by_month("effective_time")
    )


def alert_state_tables(lake: Lake) -> tuple[Table, Table]:
    """Return the join state tables, which hold the abnormal readings and admissions processed so far."""
    return (
        lake.table(
            "silver/alert_readings",
            _READING_SCHEMA,
            partition=by_month("effective_time"),
        ),
        lake.table(
            "silver/alert_admissions",
            _ADMISSION_SCHEMA,
            partition=by_month("admit_time"),
        ),
    )


def append_abnormal_alerts(
    lake: Lake, raw_encounters: DataFrame, raw_observations: DataFrame
) -> None:
    """Append each alert once, regardless of the arrival order or delay between the reading and the admission."""
    readings_state, admissions_state = (
        table.create() for table in alert_state_tables(lake)
    )
    alerts_table = abnormal_alerts_table(lake).create()

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated = snapshot(batch_df.distinct()).rows
        readings = deduplicated.where("effective_time IS NOT NULL").select(
            *_READING_SCHEMA
        )
        admissions = deduplicated.where("admit_time IS NOT NULL").select(
            *_ADMISSION_SCHEMA
        )
        matches = _join_readings_to_admissions(
            readings.unionByName(
                _read_join_candidates(
                    readings_state, "effective_time", admissions, "admit_time", 1
                )
            ),
            admissions.unionByName(
                _read_join_candidates(
                    admissions_state, "admit_time", readings, "effective_time", -1
                )
            ),
        )
        appends = (
            (alerts_table, matches),
            (readings_state, readings),
            (admissions_state, admissions),
        )
        run_concurrently(
            lake.spark, [partial(table.append_unseen, df) for table, df in appends]
        )

    abnormal_stream = (
        parse_rows_with_ids(raw_observations, OBSERVATIONS)
        .where("abnormal_flag")
        .select(*_READING_SCHEMA)
        .dropna()
    )
    admission_stream = (
        parse_rows_with_ids(raw_encounters, ENCOUNTERS)
        .select(*_ADMISSION_SCHEMA)
        .dropna()
    )
    run_available_now(
        lake,
        abnormal_alerts=foreach_batch(
            abnormal_stream.unionByName(admission_stream, allowMissingColumns=True),
            process_batch,
        ),
    )


def _read_join_candidates(
    state_table: Table,
    state_time_col: str,
    batch_df: DataFrame,
    batch_time_col: str,
    day_offset: int,
) -> DataFrame:
    """Read state rows that match a batch row's encounter key, on the same day or ``day_offset`` days from it."""
    if not state_table.has_rows():
        return state_table.read()
    days = explode(
        array(
            truncate_to_date(batch_time_col),
            date_add(truncate_to_date(batch_time_col), day_offset),
        )
    ).alias("day")
    join_keys = snapshot(
        batch_df.select(*_ENCOUNTER_KEY_SCHEMA, days).distinct(),
        months=collect_set(month_number("day")),
    )
    state_with_day = state_table.read(join_keys.metrics["months"]).withColumn(
        "day", truncate_to_date(state_time_col)
    )
    return salted_join(
        state_with_day,
        join_keys,
        [*_ENCOUNTER_KEY_SCHEMA, "day"],
        "left_semi",
        spread_by=list(state_table.schema),
    ).drop("day")


def _join_readings_to_admissions(
    readings: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Join readings to their encounter's admissions in the preceding 24 hours.

    Same-day admissions are merged into one interval, so a reading joins at most two rows per provider.
    """
    intervals = (
        admissions.groupBy(
            *_ENCOUNTER_KEY_SCHEMA,
            "provider_id",
            truncate_to_date("admit_time").alias("admit_day"),
        )
        .agg(
            F.min("admit_time").alias("opens"),
            add_hours(F.max("admit_time"), 24).alias("closes"),
        )
        .withColumn("day", explode(array("admit_day", date_add("admit_day", 1))))
    )
    readings_with_day = readings.withColumn("day", truncate_to_date("effective_time"))
    joined = salted_join(
        readings_with_day,
        intervals,
        [*_ENCOUNTER_KEY_SCHEMA, "day"],
        spread_by=["observation_id", "effective_time"],
    )
    return joined.where("effective_time BETWEEN opens AND closes")
