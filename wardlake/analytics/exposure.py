"""Temporal contact tracing from patients with a fever. Exposure propagates only forward in time.

A contact is an overlap of two stays in the same ward (provider and unit). Contact pairs are never materialized, as a
busy ward has too many. Instead, each hop runs one sweep-line pass per ward to find each stay's first overlap with an
exposed patient.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    lit,
    when,
)

from wardlake.functions.clinical import is_reading_of
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import preceding_max, next_non_null
from wardlake.operators.sweep import sweep
from wardlake.session import run_concurrently
from wardlake.sources.scratch import Materialized, checkpoint, snapshot

# Fever range in degrees Celsius; higher readings are treated as device faults.
FEVER = (38.5, 45)

_WARD_KEYS = ["provider_id", "hospital_unit"]


def exposure_tracing(
    encounters: DataFrame, observations: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Return patients exposed within ``max_hops`` contacts, with their minimum hop count and earliest exposure time.

    Only patients whose exposure is new or earlier (``changed``) after one hop can cause new exposures in the next.
    """
    valid_stays = (
        encounters.dropna(subset=_WARD_KEYS)
        .where("admit_time < discharge_time")
        .drop("encounter_type")
    )
    index_cases = (
        observations.where(
            is_reading_of("temperature", "C") & col("observation_value").between(*FEVER)
        )
        .where("effective_time IS NOT NULL")
        .select(
            "patient_id",
            lit(0).alias("hops"),
            col("effective_time").alias("exposed_at"),
        )
    )
    stays, exposed = run_concurrently(
        encounters.sparkSession,
        [
            partial(checkpoint, valid_stays),
            partial(_earliest_exposures, index_cases, 0),
        ],
    )
    for hop in range(1, max_hops + 1):
        if not exposed.metrics["changes"]:
            break
        contacts = _find_first_contacts(stays, exposed).select(
            "patient_id", lit(hop), "exposed_at"
        )
        exposed = _earliest_exposures(exposed.rows.drop("changed").union(contacts), hop)
    return exposed.rows.drop("changed")


def _earliest_exposures(exposures: DataFrame, hop: int) -> Materialized:
    earliest = exposures.groupBy("patient_id").agg(
        F.min("hops").alias("hops"),
        F.min("exposed_at").alias("exposed_at"),
        (
            ~equal_null(
                F.min("exposed_at"), F.min(when(col("hops") < hop, col("exposed_at")))
            )
        ).alias("changed"),
    )
    return snapshot(earliest, changes=count_if("changed"))


def _find_first_contacts(stays: Materialized, exposed: Materialized) -> DataFrame:
    """Find each stay's earliest contact with a newly exposed patient.

    Self-matches are harmless because they never lower a patient's exposure time or hop count.
    """
    newly_exposed = exposed.derive(
        exposed.rows.where("changed").select("patient_id", "exposed_at")
    )
    contagious_intervals = (
        salted_join(
            stays.rows, newly_exposed, ["patient_id"], spread_by=["encounter_id"]
        )
        .where("exposed_at < discharge_time")
        .withColumn("since", greatest("admit_time", "exposed_at"))
        .selectExpr(
            *_WARD_KEYS,
            "since AS instant",
            "encounter_id AS id",
            "since",
            "discharge_time AS until",
        )
    )
    admissions = stays.derive(
        stays.rows.withColumnsRenamed({"admit_time": "instant", "encounter_id": "id"})
    )
    candidates = sweep(
        admissions,
        contagious_intervals,
        _WARD_KEYS,
        present_until=preceding_max("until"),
        next_comes=next_non_null("since"),
    )
    exposure_at_admission = when(col("present_until") > col("instant"), col("instant"))
    return candidates.withColumn(
        "exposed_at", coalesce(exposure_at_admission, "next_comes")
    ).where("exposed_at < discharge_time")
