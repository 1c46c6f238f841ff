"""Tests for the pass/fail boundary of each expectation type and the quality gates built from them."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows, collect_records
from tests.frames import make_df
from wardlake.quality import suites
from wardlake.quality.expectations import (
    Between,
    InSet,
    NotNull,
    QualityError,
    RowCount,
    TimeOrder,
    Unique,
    evaluate,
    require,
)

SCHEMA = "code string, value int, limit int"
ROWS = [
    ("a", 0, 0),
    ("a", 300, 1),
    ("a", 301, None),
    ("", 1, 2),
    (None, None, 0),
    (None, None, 0),
]

# (expectation, checked row count, unexpected row count, success) when evaluated on ROWS.
CASES = [
    (NotNull("code"), 6, 2, False),
    (NotNull("limit", mostly=0.8), 6, 1, True),
    (Unique("code"), 4, 3, False),
    (Unique("value"), 4, 0, True),
    (Between("value", 0, 300), 4, 1, False),
    (Between("value", 0, 300, mostly=0.75), 4, 1, True),
    (Between("value", 0, 300, mostly=0.76), 4, 1, False),
    (Between("value", 0, None), 4, 0, True),
    (InSet("code", ["a", ""]), 4, 0, True),
    (InSet("code", ["A"]), 4, 4, False),
    (InSet("code", []), 4, 4, False),
    (TimeOrder("value", "limit"), 6, 1, False),
    (RowCount(6, 6), 6, 0, True),
    (RowCount(1, 5), 6, 0, False),
]
EXPECTATIONS = {i: expectation for i, (expectation, *_) in enumerate(CASES)}


def test_expectations_report_counts_and_success(spark):
    results = evaluate(make_df(spark, SCHEMA, ROWS), EXPECTATIONS).select(
        "number", "checked", "unexpected", "success"
    )
    assert_same_rows(
        results, [(i, *expected) for i, (_, *expected) in enumerate(CASES)]
    )


def test_empty_table_fails_only_row_count_expectations(spark):
    results = collect_records(evaluate(make_df(spark, SCHEMA, []), EXPECTATIONS))
    assert len(results) == len(CASES) and all(
        result.success == (result.kind != "row_count") for result in results
    )


@pytest.fixture
def warehouse(spark):
    return SimpleNamespace(read=lambda name: make_df(spark, SCHEMA, ROWS))


def test_quality_gate_runs_all_suites_before_failing(warehouse):
    report = suites.validate_silver(
        warehouse, {"first": [Unique("code")], "second": [Unique("value")]}
    )
    results = report.select("table_name", "total", "success", "gate_passed")
    assert_same_rows(results, [("first", 6, False, False), ("second", 6, True, False)])
    with pytest.raises(QualityError, match="first"):
        require(report, "success")


def test_quality_gate_passes_when_all_suites_pass(warehouse):
    report = suites.validate_silver(
        warehouse, {"only": [Unique("value"), RowCount(1, None)]}
    )
    assert_same_rows(report.select("gate_passed"), [(True,), (True,)])
    require(report, "success")


def test_model_checks_count_nulls_per_row_and_duplicates_per_value(warehouse):
    report = suites.check_models(warehouse, {"mart": suites.primary_key("code")})
    assert_same_rows(
        report.select("test_name", "failures", "passed"),
        [("not_null", 2, False), ("unique", 1, False)],
    )
