"""Tests for column expressions on edge-case values. The malformed text is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, transform

from tests.compare import collect_rows
from tests.frames import make_df
from tests.messy_data import EDGE_CASE_TEXTS
from wardlake.functions import csv_text, times
from wardlake.functions.parsing import read_as, write_as

PARSING_CASES = {
    "string": {" a b ": "a b", "": None, "   ": "", "\ta ": "\ta ", None: None},
    "date": {
        " 1980-02-29 ": date(1980, 2, 29),
        "1980-02-29Tanything": date(1980, 2, 29),
        "1980-02-29 25:00": date(1980, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "1981-02-29",
                "1980",
                "1980-2-9",
                "02/29/1980",
                "1980-02-29\t",
                "1980-02-291",
                "",
                None,
            ]
        ),
    },
    "timestamp_ntz": {
        "2026-03-08": datetime(2026, 3, 8),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        " 2026-03-08 02:30:00.25 ": datetime(2026, 3, 8, 2, 30, 0, 250000),
        **dict.fromkeys(
            [
                "2026-03-08T24:00:00",
                "2026-02-30T01:00:00",
                "2026-03-08T02:30:00\n",
                "now",
                "N/A",
                None,
            ]
        ),
    },
    "double": {
        "72": 72.0,
        " -.5 ": -0.5,
        "+1.e2": 100.0,
        **dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x1F",
                "37,5",
                "<90",
                "7\t",
                ".",
                "",
                None,
            ]
        ),
    },
    "boolean": {
        "True": True,
        " tRUE ": True,
        "False": False,
        "FALSE": False,
        **dict.fromkeys(["yes", "1", "t", None]),
    },
}


def evaluate(spark, expression, data_type, values):
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, f"x {data_type}", zip(values)).select(expression)
        )
    ]


@pytest.mark.parametrize("data_type", PARSING_CASES)
def test_read_as_returns_parsed_value_or_null(spark, data_type):
    cases = PARSING_CASES[data_type]
    assert (
        dict(zip(cases, evaluate(spark, read_as("x", data_type), "string", cases)))
        == cases
    )


@pytest.mark.parametrize("data_type", ["date", "timestamp_ntz", "double", "boolean"])
def test_write_as_and_read_as_round_trip(spark, data_type):
    values = list(PARSING_CASES[data_type].values())
    assert (
        evaluate(spark, read_as(write_as("x", data_type), data_type), data_type, values)
        == values
    )


def test_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    values = [datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 2, 30, 0, 500000)]
    formatted = evaluate(spark, write_as("x", "timestamp_ntz"), "timestamp_ntz", values)
    assert formatted == ["2026-03-08T02:30:00", "2026-03-08T02:30:00.500000"]


def test_time_literal_and_to_utc_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    result_df = spark.range(1).select(
        times.time_literal(dst_gap_time), times.to_utc(timestamp_seconds(lit(60)))
    )
    assert collect_rows(result_df) == [(dst_gap_time, datetime(1970, 1, 1, 0, 1))]


def test_time_arithmetic_ignores_dst_transitions(spark):
    before_dst = [datetime(2026, 3, 8, 1, 30)]
    hour_later = times.add_hours("x", 1)
    assert evaluate(
        spark, times.truncate_to_hour(hour_later), "timestamp_ntz", before_dst
    ) == [datetime(2026, 3, 8, 2)]
    hours_until_noon = times.hours_between(
        "x", times.time_literal(datetime(2026, 3, 8, 12))
    )
    assert evaluate(spark, hours_until_noon, "timestamp_ntz", before_dst) == [10.5]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        datetime(2000, 2, 28),
        datetime(2001, 2, 28),
        datetime(2001, 3, 1),
        datetime(2004, 2, 29),
    ]
    age = times.age_in_years(lit(date(2000, 2, 29)), "x")
    assert evaluate(spark, age, "timestamp_ntz", as_of_dates) == [None, 0, 1, 4]


def parse_csv_texts(spark, *texts):
    return evaluate(
        spark, transform(csv_text.records("x"), csv_text.fields), "string", texts
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_text_parses_csv_writer_output(spark, quoting, line_end):
    rows = [
        [text, "", other]
        for text, other in zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(rows)
    assert parse_csv_texts(
        spark, buffer.getvalue(), buffer.getvalue().removesuffix(line_end)
    ) == [rows, rows]


def test_csv_text_skips_bom_and_blank_lines(spark):
    texts = ["﻿a,b\n\n  \r\n1,2\n  ", "", "﻿", " \n\n", '""\n']
    assert parse_csv_texts(spark, *texts) == [
        [["a", "b"], ["1", "2"]],
        [],
        [],
        [],
        [[""]],
    ]


def test_csv_text_does_not_truncate_long_fields(spark):
    long_field = 'a "quoted",\nline ' * 50_000
    escaped = long_field.replace('"', '""')
    assert parse_csv_texts(spark, f'1,"{escaped}"\n2,x') == [
        [["1", long_field], ["2", "x"]]
    ]
