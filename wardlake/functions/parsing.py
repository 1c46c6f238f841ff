"""Convert between raw strings and typed values. Malformed input becomes null and never fails a job.

Spark's casts are too permissive on their own ('2026', '1d', 'NaN', 'yes', time zone offsets), so each value is
validated against the format that the feeds are expected to use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, rpad, trim, when

from wardlake.functions.columns import ColumnOrName, as_column

_DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_DATE_PATTERN = rf"^ *{_DAY_PATTERN}(?:[T ]|\z)"
_TIMESTAMP_PATTERN = rf"^ *{_DAY_PATTERN}(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def read_text(text: Column) -> Column:
    """Return null for an empty string, otherwise trim spaces. Tabs, case and Unicode characters are preserved."""
    return when(text != "", trim(text))


def read_date(text: Column) -> Column:
    """Parse a leading ISO date, ignoring any time component."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_time(text: Column) -> Column:
    """Parse an ISO date or timestamp without a time zone."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def read_number(text: Column) -> Column:
    """Parse a finite decimal number. Adding zero normalizes '-0' to 0, so equal values share one representation."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number + 0.0)


def read_flag(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively. Common spellings are checked first so most rows skip the regex."""
    return (
        when(text == "False", False)
        .when(text == "True", True)
        .when(text.rlike(r"^ *(?i:false) *\z"), False)
        .when(text.rlike(r"^ *(?i:true) *\z"), True)
    )


_READERS = {
    "string": read_text,
    "date": read_date,
    "timestamp_ntz": read_time,
    "double": read_number,
    "boolean": read_flag,
}


def read_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a raw string as the given silver data type."""
    return _READERS[data_type](as_column(text))


def write_as(value: ColumnOrName, data_type: str) -> Column:
    """Serialize a silver value in feed format: ISO timestamps with 0 or 6 fractional digits, booleans as True/False."""
    text = as_column(value).cast("string")
    if data_type == "timestamp_ntz":
        iso = replace(text, lit(" "), lit("T"))
        return when(
            iso.contains("."), rpad(iso, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
        ).otherwise(iso)
    if data_type == "boolean":
        return when(text == "true", "True").when(text == "false", "False")
    return text
