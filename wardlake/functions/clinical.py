"""Shared clinical rules, as column expressions on silver encounters and observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, when

from wardlake.functions.columns import is_true
from wardlake.functions.times import hours_between

# Plausible range for vital signs, threshold above which a heart rate is abnormal, readmission window in hours
# after discharge, valid encounter types, and the unit of each vital sign.
PLAUSIBLE_MIN, PLAUSIBLE_MAX = 0, 300
HIGH_HEART_RATE = 120
READMISSION_HOURS = 720
ENCOUNTER_TYPES = ("inpatient", "outpatient", "emergency")
VITAL_UNITS = {
    "heart_rate": "bpm",
    "spo2": "%",
    "temperature": "C",
    "resp_rate": "breaths/min",
}


def is_plausible() -> Column:
    """Return whether a reading is in the plausible range. Values outside it indicate a device fault."""
    return col("observation_value").between(PLAUSIBLE_MIN, PLAUSIBLE_MAX)


def is_reading_of(code: str, unit: str | None = None) -> Column:
    """Return whether a reading exactly matches ``code`` and, if given, ``unit``."""
    has_code = col("observation_code") == code
    return has_code if unit is None else has_code & (col("unit") == unit)


def in_celsius() -> Column:
    """Convert a temperature in C or F to Celsius, rounded half to even to one decimal place.

    Uses decimal arithmetic because floating-point error puts 98.69 F just below its exact value of 37.05 C.
    """

    def to_celsius(value: Column) -> Column:
        return when(col("unit").isin("C", "c"), bround(value, 1).cast("double")).when(
            col("unit").isin("F", "f"), bround((value - 32) * 5 / 9, 1).cast("double")
        )

    value = col("observation_value")
    return coalesce(to_celsius(value.try_cast("decimal(31, 18)")), to_celsius(value))


def is_abnormal() -> Column:
    """Return the ``abnormal_flag`` that source systems are expected to set: true only for a high heart rate."""
    return is_true(
        is_reading_of("heart_rate") & (col("observation_value") > HIGH_HEART_RATE)
    )


def is_inpatient() -> Column:
    return col("encounter_type") == "inpatient"


def is_completed_stay() -> Column:
    """Return whether the admit and discharge times are both present and in chronological order."""
    return col("admit_time") <= col("discharge_time")


def stay_hours() -> Column:
    """Return the length of stay in hours: null for an open stay, negative if its timestamps are reversed."""
    return hours_between("admit_time", "discharge_time")
