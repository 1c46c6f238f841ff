"""End-to-end CLI tests. All patients and observations are synthetic."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows
from wardlake.catalog import QUERIES
from wardlake.cli import main
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.monitoring.queries import reconcile_layers
from wardlake.plans.backfill import read_by_day
from wardlake.plans.gold import PATIENT_360
from wardlake.streaming.tables import current_encounters_table


def wardlake(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def deliver(lake, tmp_path):
    """Return a function that writes landing files and ingests them.

    Bronze is seeded with two patients, one encounter and one observation.
    """
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_and_ingest(suffix, records, mtime=None):
        for entity, lines in records.items():
            path = landing / f"{entity.name}{suffix}.csv"
            path.write_text("\n".join([",".join(entity.columns), *lines]))
            if mtime is not None:
                os.utime(path, (mtime, mtime))
        assert wardlake("ingest", "--lake", lake.root, "--landing", landing) == 0

    seed_records = {
        PATIENTS: [
            "P1,Ann,Stone,female,1980-02-29,Portham,ehr_a",
            "P2,Bo,Marsh,male,1990-01-01,Elmby,ehr_b",
        ],
        ENCOUNTERS: ["E1,P1,DR1,inpatient,2026-03-01T06:00:00,2026-03-02T06:00:00,ICU"],
        OBSERVATIONS: ["O1,P1,E1,heart_rate,130,bpm,2026-03-01T07:00:00,True"],
    }
    write_and_ingest("", seed_records)
    return write_and_ingest


@pytest.fixture
def warehouse(tmp_path):
    return "--warehouse", tmp_path / "warehouse", "--database", tmp_path.name


def read_gold_counts(lake):
    return (
        PATIENT_360.table(lake)
        .read()
        .select("patient_id", "total_encounters", "total_observations")
    )


def test_pipeline_builds_validated_marts_and_exports(
    spark, lake, deliver, warehouse, tmp_path
):
    assert wardlake("run", "--lake", lake.root, *warehouse) == 0
    assert wardlake("models", *warehouse) == 0
    assert wardlake("validate", *warehouse) == 0
    assert_same_rows(read_gold_counts(lake), [("P1", 1, 1), ("P2", 0, 0)])
    assert_same_rows(
        spark.table(f"{tmp_path.name}.provider_utilization"),
        [("DR1", 1, 1, 1, 0, 0, 24.0)],
    )

    for command in ("export-csv", "export-resources"):
        assert wardlake(command, "--lake", lake.root, "--output", tmp_path / "out") == 0
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "patients",
        "encounters",
        "observations",
        "Patient",
    }

    assert (
        wardlake(
            "query",
            "job_run_health",
            "--data",
            lake.root,
            "--output",
            tmp_path / "health",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "health")).select("last_status"),
        [("SUCCESS",)] * 5,
    )


def test_daily_job_builds_marts_even_if_validation_fails(
    spark, lake, deliver, warehouse, tmp_path
):
    args = "daily", "--lake", lake.root, "--landing", tmp_path / "landing", *warehouse
    assert wardlake(*args) == 0
    (tmp_path / "landing" / "encounters_2.csv").write_text(
        "encounter_id,patient_id\nE2,P2"
    )
    assert wardlake(*args) == 1
    mart_df = spark.table(f"{tmp_path.name}.patient_summary")
    assert_same_rows(
        mart_df.select("patient_id", "total_encounters"), [("P1", 1), ("P2", 1)]
    )


def test_validate_exits_nonzero_on_failed_expectation(lake, deliver, warehouse, capsys):
    deliver("_2", {ENCOUNTERS: ["E2,P2,DR1,inpatient,2026-03-02,2026-03-01,ICU"]})
    assert wardlake("clean", "--lake", lake.root) == 0
    assert wardlake("load", "--lake", lake.root, *warehouse) == 0
    assert wardlake("validate", *warehouse) == 1
    assert "time_order" in capsys.readouterr().err


def test_refresh_processes_file_regardless_of_mtime(spark, lake, deliver):
    def get_unbalanced_entities():
        return reconcile_layers(spark, lake.root).where("NOT balanced").select("entity")

    assert wardlake("refresh", "--lake", lake.root) == 0
    deliver(
        "_2", {OBSERVATIONS: ["O2,P2,,spo2,97,%,2026-03-02T07:00:00,False"]}, mtime=0
    )
    assert_same_rows(get_unbalanced_entities(), [("observations",)])

    assert wardlake("refresh", "--lake", lake.root) == 0
    assert wardlake("compact", "--lake", lake.root) == 0
    assert_same_rows(read_gold_counts(lake), [("P1", 1, 1), ("P2", 0, 1)])
    assert_same_rows(get_unbalanced_entities(), [])


def test_refresh_retracts_old_rows_of_redelivered_file(lake, deliver):
    assert wardlake("refresh", "--lake", lake.root) == 0
    patient_files = lake.silver(PATIENTS).head().files
    deliver("", {OBSERVATIONS: ["O2,P2,,spo2,97,%,2026-03-02T07:00:00,False"]})
    assert wardlake("refresh", "--lake", lake.root) == 0
    assert_same_rows(read_gold_counts(lake), [("P1", 1, 0), ("P2", 0, 1)])
    assert lake.silver(PATIENTS).head().files == patient_files


def test_merged_corrections_persist_in_silver(
    spark, lake, deliver, warehouse, tmp_path
):
    assert (
        wardlake("clean", "--lake", lake.root)
        == wardlake("by-day", "--lake", lake.root)
        == 0
    )
    deliver(
        "_2",
        {
            ENCOUNTERS: ["E1,P1,DR9,,,,"],
            OBSERVATIONS: ["O1,P1,E1,heart_rate,103,bpm,2026-03-02,False"],
        },
    )
    (tmp_path / "P2.json").write_text(
        '{"resourceType": "Patient", "id": "P2", "address": [{"city": "Oakton"}]}'
    )

    assert (
        wardlake("merge-deliveries", "--lake", lake.root, "--entity", "encounters") == 0
    )
    assert (
        wardlake("merge-resources", "--lake", lake.root, "--documents", tmp_path) == 0
    )
    assert wardlake("by-day", "--lake", lake.root, "--since", "2000-01-01") == 0

    assert_same_rows(read_by_day(lake).select("observation_value"), [(103.0,)])

    def assert_corrected(read=lambda table: table.read()):
        assert_same_rows(
            read(lake.silver(ENCOUNTERS)).select("provider_id"), [("DR9",)]
        )
        patients_df = read(lake.silver(PATIENTS)).select("given_name", "city")
        assert_same_rows(patients_df, [("Ann", "Portham"), ("Bo", "Oakton")])

    assert_corrected()
    assert wardlake("compact", "--lake", lake.root) == 0
    assert_corrected(lambda table: spark.read.parquet(table.path))
    assert wardlake("refresh", "--lake", lake.root) == 0
    assert_corrected()
    deliver("_3", {ENCOUNTERS: ["E1,P1,DR0,,,,"]})
    for command in (["refresh"], ["run", *warehouse]):
        assert wardlake(*command, "--lake", lake.root) == 0
        assert_corrected()


def test_trained_model_scores_another_lake(spark, lake, deliver, small_dir, tmp_path):
    model_path = tmp_path / "model"
    scores_path = tmp_path / "scores"
    settings = "--set", "model_path", model_path, "--set", "train_before", "2026-06-01"
    assert (
        wardlake("query", "readmission_risk_model", "--data", small_dir, *settings) == 0
    )
    assert wardlake("clean", "--lake", lake.root) == 0
    assert (
        wardlake(
            "score",
            "readmission",
            "--lake",
            lake.root,
            "--model",
            model_path,
            "--output",
            scores_path,
        )
        == 0
    )
    (prediction,) = spark.read.parquet(str(scores_path)).collect()
    assert prediction.encounter_id == "E1" and 0 < prediction.risk < 1


def test_stream_writes_its_table_to_the_lake(lake, small_dir):
    assert (
        wardlake(
            "stream",
            "stream_upsert_encounters",
            "--lake",
            lake.root,
            "--data",
            small_dir,
        )
        == 0
    )
    assert_matches_reference_sql(
        current_encounters_table(lake).read(), small_dir, "stream_upsert_encounters"
    )


def test_query_rejects_unknown_option(spark, small_dir):
    with pytest.raises(ValueError, match="it has: seed"):
        wardlake(
            "query", "chart_review_sample", "--data", small_dir, "--set", "sead", 1
        )


def test_list_shows_query_options(capsys):
    assert wardlake("list", "exposure_tracing") == 0
    assert "--set max_hops (default: 3)" in capsys.readouterr().out


def test_list_shows_queries_without_starting_spark():
    stdout = subprocess.check_output(
        [sys.executable, "-m", "wardlake", "list"], cwd=Path(__file__).parents[1]
    )
    assert [line.split()[0] for line in stdout.decode().splitlines()] == list(QUERIES)
