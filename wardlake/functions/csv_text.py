"""Parse CSV content stored in a string column.

Spark's CSV reader applies one header to every file in a scan and cannot read from a column. Each delivered file
has its own header, so records and fields are split with regular expressions instead. All quantifiers are
possessive, so matching runs in linear time and cannot overflow the stack, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from wardlake.functions.columns import ColumnOrName

# A field is an optional quoted part (any characters), then unquoted text up to the next comma or line ending.
QUOTED = r'"(?:[^"]++|"")*+"'
UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{QUOTED})?+{UNQUOTED}"
BLANK_LINES = r"(?: *+\r?\n)*+"
_RECORD = (
    rf"\G(?:\A\uFEFF)?+{BLANK_LINES}(?! *+\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
)


def records(text: ColumnOrName) -> Column:
    """Split CSV text into an array of records, including the header. Drop the BOM, blank lines and line endings."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def parse_header(text: ColumnOrName) -> Column:
    """Return the column names from the first record, or an empty array if the file has no records."""
    header = regexp_extract(text, _RECORD, 1)
    return when(header == "", array()).otherwise(fields(header))


def fields(record: ColumnOrName) -> Column:
    """Parse a record into an array of unquoted fields. Records without quotes are simply split on commas."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(contains(record, lit('"')), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
