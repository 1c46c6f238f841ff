"""Date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestamp_diff`` and ``date_format`` convert these values through the session time zone, which
shifts those that fall in a daylight saving transition. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_micros,
    when,
    year,
)

from wardlake.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return as_column(timestamp) + make_dt_interval(hours=lit(hours).cast("int"))


def follows_within(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    """Return whether ``end`` is between 0 and ``hours`` hours after ``start``, inclusive.

    Each column is referenced only once, because predicate pushdown can repeat upstream parsing for every reference.
    """
    half_window = make_dt_interval(mins=lit(hours * 30))
    return F.abs(as_column(end) - as_column(start) - half_window) <= half_window


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that is smallest for the latest timestamp, for descending order inside a struct."""
    return time_literal(_EPOCH) - as_column(timestamp)


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_hours(start_of_day(truncate_to_date(timestamp)), hour(timestamp))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_date(timestamp), "month")


def to_utc(instant: ColumnOrName) -> Column:
    """Convert an instant, such as a file's modification time, to a ``timestamp_ntz`` in UTC."""
    return time_literal(_EPOCH) + unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")


def utc_now() -> Column:
    return to_utc(current_timestamp())


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age in whole years at ``as_of``, or null before birth. 29 February counts as 1 March in non-leap years."""
    dob = as_column(birth_date)
    as_of_date = truncate_to_date(as_of)
    is_before_birthday = month(as_of_date) * 100 + F.day(as_of_date) < month(
        dob
    ) * 100 + F.day(dob)
    return when(
        dob <= as_of_date, year(as_of_date) - year(dob) - is_before_birthday.cast("int")
    )


def age_decade(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return ``age_in_years`` rounded down to a multiple of ten."""
    return (age_in_years(birth_date, as_of) / 10).cast("int") * 10
