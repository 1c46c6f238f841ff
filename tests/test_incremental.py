"""Tests that merges, refreshes and backfills are incremental, restartable and idempotent."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.frames import make_raw_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.plans import backfill, merges
from wardlake.plans.gold import PATIENT_SUMMARY, PROVIDER_UTILIZATION
from wardlake.plans.inputs import load_dataset, raw_rows, raw_tables
from wardlake.plans.silver import merge_into_silver
from wardlake.plans.tallies import IncrementalAggregate
from wardlake.plans.workspaces import create_silver_lake
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table

CUTOFF = datetime(2026, 6, 24)


def test_merging_deliveries_and_documents_is_idempotent(spark, messy_dir):
    lake = create_silver_lake(spark, messy_dir, [PATIENTS, ENCOUNTERS])
    for is_rerun in (False, True):
        versions = {
            entity: lake.silver(entity).head().stamp
            for entity in (PATIENTS, ENCOUNTERS)
        }
        merges.upsert_deliveries(
            lake, ENCOUNTERS, load_dataset(spark, messy_dir, "landing_files")
        )
        merges.merge_resources(
            lake, load_dataset(spark, messy_dir, "patient_documents")
        )
        for entity, version in versions.items():
            assert (lake.silver(entity).head().stamp == version) == is_rerun


def test_object_registry_upsert_counts_each_delivery_once(spark, lake, messy_dir):
    registry_df, files_df = (
        load_dataset(spark, messy_dir, name)
        for name in ("raw_file_registry", "landing_files")
    )
    for batch_df in (files_df.where("file_id < 30"), files_df, files_df):
        merges.upsert_object_registry(lake, registry_df, batch_df)
    assert_matches_reference_sql(
        merges.object_registry(lake).read(), messy_dir, "upsert_file_registry"
    )


def refresh(mart, lake, **rows):
    mart.refresh(
        lake,
        lambda entity: merge_into_silver(
            lake, entity, make_raw_df(lake.spark, entity, *rows.get(entity.name, ()))
        ),
    )
    return mart.table(lake).read()


def forbid_history_reads(monkeypatch):
    """Fail any job that reads silver encounters or observations other than to merge into them by ID."""
    original_read = Table.read

    def guarded_read(table, *partitions):
        assert not table.path.endswith(("silver/encounters", "silver/observations"))
        return original_read(table, *partitions)

    monkeypatch.setattr(Table, "read", guarded_read)


def test_correction_reassigns_encounter_provider_without_reading_history(
    lake, monkeypatch
):
    refresh(
        PROVIDER_UTILIZATION,
        lake,
        encounters=[("E1", "P1", "DR1"), ("E2", "P1", "DR2"), ("E3", "P1", "DR3")],
    )
    forbid_history_reads(monkeypatch)
    mart_df = refresh(
        PROVIDER_UTILIZATION,
        lake,
        encounters=[("E2", "P1", "DR1"), ("E3", "P1", "DR3")],
    )
    columns = ("provider_id", "total_encounters", "total_patients_served")
    assert_same_rows(mart_df.select(*columns), [("DR1", 2, 1), ("DR3", 1, 1)])


def test_new_observation_for_placeholder_patient_does_not_reaggregate_history(
    lake, monkeypatch
):
    history = [(f"O{i}", "P000000", None, None, "70") for i in range(999)]
    refresh(
        PATIENT_SUMMARY,
        lake,
        patients=[("P000000",)],
        encounters=[("E1", "P000000")],
        observations=history,
    )
    forbid_history_reads(monkeypatch)
    mart_df = refresh(
        PATIENT_SUMMARY, lake, observations=[("O999", "P000000", None, None, "170")]
    )
    assert_same_rows(
        mart_df.select("total_observations", "avg_observation_value"), [(1000, 70.1)]
    )


def test_retracting_first_admission_and_extreme_value_recomputes_aggregates(lake):
    encounters = [
        (f"E{day}", pid, None, None, f"2026-01-0{day}")
        for day, pid in enumerate(["P2", "P2", "P3"], 1)
    ]
    observations = [("O1", "P2", None, None, "1e300"), ("O2", "P2", None, None, "70")]
    refresh(
        PATIENT_SUMMARY,
        lake,
        patients=[("P2",), ("P3",)],
        encounters=encounters,
        observations=observations,
    )
    mart_df = refresh(
        PATIENT_SUMMARY,
        lake,
        encounters=[("E1", "P1"), ("E3", "P1")],
        observations=[("O1", "P1")],
    )
    metrics_df = mart_df.select(
        "patient_id", "total_encounters", "first_admit_time", "avg_observation_value"
    )
    assert_same_rows(
        metrics_df, [("P2", 1, datetime(2026, 1, 2), 70.0), ("P3", 0, None, None)]
    )


def test_rows_with_backdated_landing_time_are_not_skipped(spark, lake):
    initial_df = make_raw_df(spark, ENCOUNTERS, ("E1", "P1", "DR1"))
    backdated_df = make_raw_df(
        spark, ENCOUNTERS, ("E2", "P2", "DR1"), landed_at=datetime(2020, 1, 1)
    )
    for raw_df in (initial_df, initial_df.union(backdated_df)):
        PROVIDER_UTILIZATION.apply_landed(lake, {ENCOUNTERS: raw_df})
    assert_same_rows(
        PROVIDER_UTILIZATION.table(lake).read().select("total_encounters"), [(2,)]
    )


def test_refresh_interrupted_after_silver_does_not_double_count(
    spark, lake, messy_dir, monkeypatch
):
    raw_dfs = raw_tables(spark, messy_dir)
    PATIENT_SUMMARY.apply_landed(lake, raw_dfs, before=CUTOFF)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(IncrementalAggregate, "follow", lambda *_: 1 / 0)
        PATIENT_SUMMARY.apply_landed(lake, raw_dfs)
    for _ in range(2):
        PATIENT_SUMMARY.apply_landed(lake, raw_dfs)
    assert_matches_reference_sql(
        PATIENT_SUMMARY.table(lake).read(), messy_dir, "patient_summary"
    )


def test_backfill_rewrites_only_changed_partitions(spark, lake):
    def make_batch(*rows):
        return make_raw_df(
            spark,
            OBSERVATIONS,
            *(
                (obs_id, "P1", None, None, value, None, day)
                for obs_id, value, day in rows
            ),
        )

    def list_partition_files(day):
        return sorted(Path(lake.root).glob(f"silver/*/effective_date={day}/*"))

    backfill.store_by_day(
        lake,
        make_batch(
            ("O1", "5", "2026-01-01"), ("O2", "5", "2026-01-02"), ("O3", "5", None)
        ),
    )
    original_files = list_partition_files("2026-01-01")
    late_df = make_batch(
        ("O1", "5", "2026-01-01"), ("O2", "4", "2026-01-03"), ("O3", "4", "2026-01-03")
    )

    expected_changes = [
        (date(2026, 1, 2), 1, 0, 0, 1),
        (None, 1, 0, 0, 1),
        (date(2026, 1, 3), 0, 2, 2, 0),
    ]
    assert_same_rows(backfill.backfill(lake, late_df), expected_changes)
    assert backfill.backfill(lake, late_df).isEmpty()
    assert original_files and list_partition_files("2026-01-01") == original_files
    stored_df = backfill.read_by_day(lake).select("observation_id", "effective_date")
    assert_same_rows(
        stored_df,
        [("O1", date(2026, 1, 1)), ("O2", date(2026, 1, 3)), ("O3", date(2026, 1, 3))],
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_backfilled_table_matches_full_rebuild(request, session, messy_dir, tmp_path):
    lake = Lake(request.getfixturevalue(session), str(tmp_path))
    raw_df = raw_rows(lake.spark, messy_dir, OBSERVATIONS)
    backfill.store_by_day(lake, raw_df.where("landed_at < '2026-03-08'"))
    backfill.backfill(lake, raw_df.where("landed_at >= '2026-03-08'"))
    assert_matches_reference_sql(
        backfill.read_by_day(lake).drop("effective_date"),
        messy_dir,
        "clean_observations",
    )
