"""Group each patient's readings into monitoring sessions separated by an inactivity gap.

Spark's ``session_window`` closes a session only at a watermark and drops later data. This module merges existing
sessions with partial sessions built from new readings, so a reading counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    when,
)

from wardlake.entities import OBSERVATIONS
from wardlake.functions.columns import is_true
from wardlake.functions.partitions import by_month, month_number
from wardlake.functions.times import truncate_to_date, seconds_between
from wardlake.plans.silver import parse_rows_with_ids
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import snapshot
from wardlake.sources.table import Table
from wardlake.streaming.running import run_available_now, foreach_batch

_MULTI_MONTH_PARTITION = -1


def monitoring_sessions_table(lake: Lake) -> Table:
    """Return the sessions table, partitioned by month. The few multi-month sessions share one partition."""
    time_cols = {"session_start": "timestamp_ntz", "session_end": "timestamp_ntz"}
    schema = {
        "patient_id": "string",
        **time_cols,
        "readings": "bigint",
        "abnormal_readings": "bigint",
    }
    return lake.table(
        "gold/monitoring_sessions",
        schema,
        ["patient_id", *time_cols],
        _month_partition_expr,
    )


def _month_partition_expr() -> Column:
    start_month = month_number("session_start")
    end_month = month_number("session_end")
    return when(start_month == end_month, start_month).otherwise(_MULTI_MONTH_PARTITION)


def session_readings_table(lake: Lake) -> Table:
    """Return the state table of processed readings, used for deduplication."""
    return lake.table(
        "silver/session_readings",
        OBSERVATIONS.schema,
        partition=by_month("effective_time"),
    )


def update_monitoring_sessions(
    lake: Lake, raw: DataFrame, max_gap_minutes: int = 30
) -> None:
    """Update ``gold/monitoring_sessions``. A late reading may extend an existing session or merge two."""
    readings_state = session_readings_table(lake).create()
    sessions_table = monitoring_sessions_table(lake).create()

    def process_batch(batch_df: DataFrame) -> None:
        new_readings = readings_state.unseen(batch_df)
        state_version = readings_state.head().stamp
        if not new_readings.count:
            return
        # If the job stops between the two writes, Spark replays the batch. The recorded version prevents double counting.
        if sessions_table.note().get("counted_after") != state_version:
            partial_sessions = snapshot(
                _build_partial_sessions(new_readings.rows, max_gap_minutes)
            ).rows
            candidates = _find_candidate_sessions(
                sessions_table, partial_sessions, max_gap_minutes
            )
            merged = _merge_partial_sessions(
                partial_sessions.unionByName(candidates), max_gap_minutes
            )
            sessions_table.upsert(
                merged, dropping=candidates, note={"counted_after": state_version}
            )
        readings_state.append(new_readings.rows)

    readings = parse_rows_with_ids(raw.select(*OBSERVATIONS.columns), OBSERVATIONS)
    run_available_now(lake, monitoring_sessions=foreach_batch(readings, process_batch))


def _find_candidate_sessions(
    sessions_table: Table, partial_sessions: DataFrame, max_gap_minutes: int
) -> DataFrame:
    """Return existing sessions that share a patient and a day with a partial session padded by the gap."""
    if not sessions_table.has_rows():
        return sessions_table.read()
    start = col("session_start")
    end = col("session_end")
    gap = make_dt_interval(mins=lit(max_gap_minutes))
    patient_days = partial_sessions.select(
        "patient_id",
        explode(
            sequence(truncate_to_date(start - gap), truncate_to_date(end + gap))
        ).alias("day"),
    )
    join_keys = snapshot(
        patient_days.distinct(), months=collect_set(month_number("day"))
    )
    existing = sessions_table.read(
        {*join_keys.metrics["months"], _MULTI_MONTH_PARTITION}
    )
    session_days = existing.withColumn(
        "day", explode(sequence(truncate_to_date(start), truncate_to_date(end)))
    )
    return snapshot(
        session_days.join(join_keys.rows, ["patient_id", "day"], "left_semi")
        .drop("day")
        .distinct()
    ).rows


def _build_partial_sessions(readings: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Pre-aggregate each patient's readings into time buckets of ``max_gap_minutes``.

    Readings in a bucket always share a session, so even a high-volume patient needs only one row per bucket.
    """
    single_reading_sessions = readings.where("effective_time IS NOT NULL").select(
        "patient_id",
        col("effective_time").alias("session_start"),
        col("effective_time").alias("session_end"),
        lit(1).alias("readings"),
        is_true("abnormal_flag").cast("int").alias("abnormal_readings"),
    )
    time_bucket = floor(
        (hour("session_start") * 60 + minute("session_start")) / max_gap_minutes
    )
    return _aggregate_sessions(
        single_reading_sessions.groupBy(
            "patient_id",
            truncate_to_date("session_start").alias("day"),
            time_bucket.alias("slot"),
        )
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, max_gap_minutes: int
) -> DataFrame:
    patient_window = Window.partitionBy("patient_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_sessions(
        partial_sessions.withColumn(
            "after_silence",
            seconds_between(previous_max_end, "session_start") > max_gap_minutes * 60,
        )
        .withColumn("session", count_if("after_silence").over(patient_window))
        .groupBy("patient_id", "session")
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    agg_fns = {
        "session_start": F.min,
        "session_end": F.max,
        "readings": F.sum,
        "abnormal_readings": F.sum,
    }
    aggregated = grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    return aggregated.select("patient_id", *agg_fns)
