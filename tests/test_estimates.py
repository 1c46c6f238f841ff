"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_records,
    collect_rows,
)
from wardlake.analytics import estimates, queries, utilization
from wardlake.entities import ENCOUNTERS
from wardlake.plans.inputs import silver_rows


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def silver(data_dir, entity_name, *non_null_columns):
    rows = collect_records(run_reference_sql(data_dir, f"clean_{entity_name}"))
    return [
        row
        for row in rows
        if all(getattr(row, column) is not None for column in non_null_columns)
    ]


def assert_estimates(result_df, patients_by_key):
    """Assert that each row has two keys, an exact encounter count and an approximate distinct patient count."""
    rows = collect_rows(result_df)
    assert_same_rows([row[:2] for row in rows], patients_by_key)
    for *key, encounter_count, estimate in rows:
        patient_ids = patients_by_key[tuple(key)]
        assert encounter_count == len(patient_ids)
        assert estimate == pytest.approx(len(set(patient_ids)), rel=0.05, abs=2)


def test_approx_patients_served_at_every_grouping_level(spark, data_dir):
    patients_by_key = defaultdict(list)
    for encounter in silver(data_dir, "encounters", "provider_id", "admit_time"):
        for provider in (encounter.provider_id, None):
            for month in (encounter.admit_time.date().replace(day=1), None):
                patients_by_key[provider, month].append(encounter.patient_id)
    assert_estimates(queries.approx_patients_served(spark, data_dir), patients_by_key)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS patient_id", "'DR1' AS provider_id", "now() AS admit_time"
    )
    sketches_df = estimates.sketch_provider_months(df)
    assert len(sketches_df.first().patients) < 17_000
    assert estimates.patients_served(
        sketches_df
    ).first().patients_estimate == pytest.approx(300_000, rel=0.03)


def test_rolling_active_patients(spark, data_dir):
    patients_by_unit_day = defaultdict(list)
    for encounter in silver(data_dir, "encounters", "hospital_unit", "admit_time"):
        patients_by_unit_day[
            encounter.hospital_unit, encounter.admit_time.date()
        ].append(encounter.patient_id)
    patients_by_window = defaultdict(list)
    for unit, day in patients_by_unit_day:
        for (other_unit, other_day), patient_ids in patients_by_unit_day.items():
            if other_unit == unit and 0 <= (day - other_day).days < 30:
                patients_by_window[unit, day] += patient_ids
    assert_estimates(
        queries.approx_rolling_active_patients(spark, data_dir), patients_by_window
    )


def test_vital_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for observation in silver(data_dir, "observations", "observation_value"):
        groups[observation.observation_code, observation.unit].append(
            observation.observation_value
        )
    rows = collect_rows(queries.approx_vital_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for code, unit, n, *quantiles in rows:
        values, tolerance = sorted(groups[code, unit]), 0.002 * n + 1
        for probability, value in zip((0.025, 0.5, 0.975), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_review_sample_has_expected_size_and_weights_and_is_unbiased(spark, data_dir):
    ids_by_provider = defaultdict(list)
    sample_by_provider = defaultdict(list)
    for encounter in silver(data_dir, "encounters", "provider_id"):
        ids_by_provider[encounter.provider_id].append(encounter.encounter_id)
    for row in collect_records(queries.chart_review_sample(spark, data_dir)):
        sample_by_provider[row.provider_id].append(row)

    percentile_ranks = []
    for provider, ids in ids_by_provider.items():
        rows = sample_by_provider[provider]
        assert len({row.encounter_id for row in rows}) == len(rows) == min(len(ids), 5)
        assert {(row.provider_encounters, row.weight) for row in rows} == {
            (len(ids), len(ids) / len(rows))
        }
        percentile_ranks += [
            (sorted(ids).index(row.encounter_id) + 0.5) / len(ids) for row in rows
        ]
    assert abs(mean(percentile_ranks) - 0.5) < 1.2 / math.sqrt(len(percentile_ranks))


def test_review_sample_depends_on_seed_not_row_order(spark, small_dir):
    encounters_df = silver_rows(spark, small_dir, ENCOUNTERS)
    sample = collect_rows(utilization.chart_review_sample(encounters_df, seed=1))
    assert_same_rows(
        utilization.chart_review_sample(
            encounters_df.repartition(5, "admit_time"), seed=1
        ),
        sample,
    )
    assert set(
        collect_rows(utilization.chart_review_sample(encounters_df, seed=2))
    ) != set(sample)
