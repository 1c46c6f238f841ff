"""Tests for column profiling on tables that span multiple batches or tasks. All data is synthetic."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same_rows
from wardlake.entities import Entity
from wardlake.quality.profiling import column_profile

TAGS = Entity(
    "tags",
    {"tag_id": "string", "label": "string", "seen": "string"},
    time_column="seen",
)


def make_tags_df(spark, num_rows):
    label_expr = "get(array('é', 'b', ' a', '  ', ''), int(id % 6)) AS label"
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "string(id) AS tag_id", label_expr, "string(NULL) AS seen"
    )


def test_distinct_count_deduplicates_values_across_batches(spark):
    expected = [
        ("tag_id", 60_000, 0, 0, 0, 60_000, 5, "0", 1),
        ("label", 60_000, 10_000, 20_000, 10_000, 5, 2, "", 10_000),
        ("seen", 60_000, 60_000, 0, 0, 0, None, None, 0),
    ]
    assert_same_rows(column_profile(make_tags_df(spark, 60_000), TAGS), expected)


@pytest.mark.parametrize("count", [20_000_000, 200_000_000])
def test_values_per_task_stay_bounded_as_table_grows(spark, capsys, count):
    column_profile(make_tags_df(spark, count), TAGS).explain()
    _, num_partitions, scan_plan = re.split(
        r"hashpartitioning\(place#\d+, value#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert count * len(TAGS.columns) / int(num_partitions) <= 2_000_000
    assert "Aggregate" not in scan_plan
