"""Patient flow analytics: timelines, unit transitions and frequent care paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    get,
    lit,
    size,
    stack,
    struct,
    when,
)

from wardlake.analytics.stays import ADMISSION_ORDER, STAY_COLUMNS
from wardlake.functions.times import hours_between, seconds_between
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import sort_within_keys, row_number, lag
from wardlake.operators.sweep import asof_join_forward
from wardlake.sources.scratch import Materialized, checkpoint, snapshot

# Tie-break order for a patient's events with the same timestamp.
_EVENT_KINDS = ["admit", "observation", "discharge"]


def patient_timelines(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Combine each patient's admissions, observations and discharges into one numbered timeline."""
    admit, observation, discharge = map(lit, range(len(_EVENT_KINDS)))
    encounter_events = stack(
        lit(2), admit, "admit_time", discharge, "discharge_time"
    ).alias("kind", "event_time")
    events = (
        encounters.select(
            col("encounter_id").alias("event_id"), "patient_id", encounter_events
        )
        .union(
            observations.select(
                "observation_id", "patient_id", observation, "effective_time"
            )
        )
        .where("event_time IS NOT NULL")
    )
    timelines = sort_within_keys(
        events, ["patient_id"], ["event_time", "kind", "event_id"]
    )
    return timelines.scan(
        position=row_number(), previous_time=lag("event_time")
    ).rows.select(
        get(lit(_EVENT_KINDS), "kind").alias("event_kind"),
        "event_id",
        "patient_id",
        "event_time",
        "position",
        seconds_between("previous_time", "event_time")
        .cast("double")
        .alias("seconds_since_previous"),
    )


def unit_transitions(encounters: DataFrame) -> DataFrame:
    """Compute the count, share and average gap in hours of unit transitions between consecutive stays."""
    stays = encounters.dropna(subset=["admit_time", "hospital_unit"]).selectExpr(
        *STAY_COLUMNS, "hospital_unit AS to_unit"
    )
    transitions = sort_within_keys(stays, ["patient_id"], ADMISSION_ORDER).scan(
        from_unit=lag("to_unit"), left_at=lag("discharge_time")
    )
    gap_hours = when(col("left_at") > col("admit_time"), 0).otherwise(
        hours_between("left_at", "admit_time")
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_unit")
    )
    return (
        transitions.rows.where("from_unit IS NOT NULL")
        .groupBy("from_unit", "to_unit")
        .agg(count("*").alias("transitions"), avg(gap_hours).alias("avg_gap_hours"))
        .select(
            "from_unit", "to_unit", "transitions", share.alias("share"), "avg_gap_hours"
        )
    )


def frequent_care_paths(
    encounters: DataFrame, max_length: int = 4, min_support_pct: float = 1
) -> DataFrame:
    """Mine sequences of two or more units, gaps allowed, followed by at least ``min_support_pct`` percent of patients.

    Paths grow by one unit per pass. For each patient and frequent path, only the earliest stay that completes the
    path is kept. This avoids collecting a patient's stays into one row, as MLlib's PrefixSpan requires.
    """
    stays = encounters.dropna(subset=["admit_time", "hospital_unit"]).select(
        "patient_id",
        array("hospital_unit").alias("step"),
        struct(*ADMISSION_ORDER).alias("stay"),
    )
    visits = checkpoint(stays)
    spans = visits.rows.groupBy("patient_id", "step").agg(
        F.min("stay").alias("reached"), F.max("stay").alias("last")
    )
    unit_spans = snapshot(spans).rows
    path_matches = unit_spans.selectExpr("patient_id", "step AS path", "reached")
    patient_count = path_matches.select("patient_id").distinct().count()

    def find_frequent_paths(df: DataFrame) -> Materialized:
        return checkpoint(
            df.groupBy("path")
            .count()
            .where(col("count") * 100 >= patient_count * min_support_pct)
        )

    levels = [find_frequent_paths(path_matches)]
    for length in range(2, max_length + 1):
        frequent_matches = salted_join(
            path_matches, levels[-1], ["path"], "left_semi", spread_by=["patient_id"]
        )
        candidates = snapshot(_extend_paths(frequent_matches, unit_spans))
        levels.append(find_frequent_paths(candidates.rows))
        if length < max_length:
            probes = candidates.rows.selectExpr(
                "patient_id", "step", "reached AS instant", "path AS id"
            )
            events = visits.rows.selectExpr(
                "patient_id", "step", "stay AS instant", "step AS id", "stay AS payload"
            )
            next_stays = asof_join_forward(
                Materialized(probes, max(candidates.count, visits.count), {}),
                events,
                ["patient_id", "step"],
            )
            path_matches = snapshot(
                next_stays.selectExpr("patient_id", "id AS path", "found AS reached")
            ).rows

    paths = reduce(DataFrame.union, (level.rows for level in levels))
    return paths.where("size(path) > 1").select(
        *(get("path", i).alias(f"unit_{i + 1}") for i in range(max_length)),
        col("count").alias("patients"),
        (col("count") / patient_count).alias("support"),
    )


def _extend_paths(frequent_matches: DataFrame, unit_spans: DataFrame) -> DataFrame:
    """Extend each patient's frequent paths by one ``step``. ``reached`` is the stay that completed the prefix.

    A path can be frequent only if both its prefix and its suffix are frequent. Candidates are therefore generated by
    self-joining a patient's frequent paths (Zaki, 2001), rather than joining them to individual stays.
    """
    overlap_length = size("path") - 1
    last_step = F.slice("path", -1, 1).alias("step")
    prefixes = frequent_matches.withColumn("middle", F.slice("path", 2, overlap_length))
    suffixes = frequent_matches.select(
        "patient_id", F.slice("path", 1, overlap_length).alias("middle"), last_step
    )
    return (
        prefixes.join(
            suffixes.join(unit_spans.drop("reached"), ["patient_id", "step"]),
            ["patient_id", "middle"],
        )
        .where("last > reached")
        .select("patient_id", "step", concat("path", "step").alias("path"), "reached")
    )
