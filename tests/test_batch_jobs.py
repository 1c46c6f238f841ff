"""Tests for cleaning, marts, exports and the end-to-end pipeline. All personal data is synthetic."""

from __future__ import annotations

import csv
import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_records,
)
from tests.frames import make_df, make_raw_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.plans import extracts, marts, resources, warehousing
from wardlake.plans.drill import FailingWarehouse, SimulatedOutage
from wardlake.plans.full_run import run_bronze_to_gold
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.run_log import read_run_log
from wardlake.plans.silver import clean, rebuild_silver, write_bronze_extract
from wardlake.plans.workspaces import create_bronze_lake, create_silver_lake
from wardlake.sources.csv_files import read_csv
from wardlake.sources.landing import read_document_folder
from wardlake.sources.warehouse import CatalogWarehouse

ANN = ("P1", "Ann", 'O"Hara', "female", date(1980, 2, 29), "Ünï,\nby the sea", "ehr_a")


@pytest.fixture
def warehouse(spark):
    with CatalogWarehouse.scratch(spark) as scratch:
        yield scratch


def test_clean_deduplicates_by_id_without_merging_rows(spark):
    raw_df = make_raw_df(
        spark,
        ENCOUNTERS,
        ("E1", None, "DR0"),
        (" E1", "P1", None, "inpatient"),
        ("E1 ", "P1", "DR2", None, "2026-02-30"),
        ("E1", "P2", "DR1", "inpatient", "2026-01-01"),
        ("e1", " ", "DR3"),
        ("E2", "", "DR4"),
        (None, "P3", "DR5"),
    )
    cleaned_df = clean(raw_df, ENCOUNTERS).drop("discharge_time", "hospital_unit")
    assert_same_rows(
        cleaned_df, [("E1", "P1", "DR2", None, None), ("e1", "", "DR3", None, None)]
    )


def test_rebuild_silver_overwrites_previous_output(spark, lake):
    write_bronze_extract(lake, PATIENTS, make_raw_df(spark, PATIENTS, ("P1",), ("P2",)))
    assert rebuild_silver(lake, PATIENTS) == 2
    write_bronze_extract(lake, PATIENTS, make_raw_df(spark, PATIENTS, ("007",)))
    assert rebuild_silver(lake, PATIENTS) == 1
    assert_same_rows(
        spark.read.parquet(lake.path("silver/patients")).select("patient_id"),
        [("007",)],
    )


def test_bronze_extract_is_split_into_compressed_files_without_shuffle(spark, lake):
    attr_exprs = (f"'a,\\nb' AS {name}" for name in PATIENTS.attributes)
    write_bronze_extract(
        lake,
        PATIENTS,
        spark.range(0, 120_000, 1, 1).selectExpr(
            "string(id) AS patient_id", *attr_exprs
        ),
    )
    records_by_file = []
    for part in sorted(Path(lake.path("bronze/patients")).glob("part-*")):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == PATIENTS.columns
        records_by_file.append(records)
    assert list(map(len, records_by_file)) == [100_000, 20_000]
    assert records_by_file[0] + records_by_file[1] == [
        [str(i), *["a,\nb"] * 6] for i in range(120_000)
    ]
    assert rebuild_silver(lake, PATIENTS) == 120_000


def test_extract_with_mismatched_header_is_rejected(lake):
    extract_path = Path(lake.path("bronze/patients.csv"))
    extract_path.parent.mkdir(parents=True)
    extract_path.write_text(",".join(reversed(PATIENTS.columns)) + "\na,b,c,d,e,f,g\n")
    with pytest.raises(Exception, match="header does not conform"):
        rebuild_silver(lake, PATIENTS)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "readings.csv").write_text("id,value,flag\nO1,36.5,True\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "string"),
        ("value", "double"),
        ("flag", "boolean"),
    ]


def test_marts_compute_expected_aggregates(spark):
    morning = datetime(2026, 3, 1, 6)
    noon = datetime(2026, 3, 1, 12)
    patients = make_df(spark, PATIENTS.schema, [("P1",), ("P2",)])
    encounter_rows = [
        ("E1", "P1", "DR1", "inpatient", morning, noon),
        ("E2", "P1", "DR1", "Inpatient", noon, None),
        ("E3", "unknown", "DR1", "emergency", noon, datetime(2026, 3, 1, 11)),
        ("E4", "P1", None, "outpatient"),
    ]
    observation_rows = [
        {"patient_id": "P1", "observation_value": value, "abnormal_flag": flag}
        for value, flag in [(130.0, True), (70.0, None), (None, False)]
    ]
    encounters = make_df(spark, ENCOUNTERS.schema, encounter_rows)
    observations = make_df(spark, OBSERVATIONS.schema, observation_rows)

    summary = marts.patient_summary(patients, encounters, observations).drop(
        *PATIENTS.attributes
    )
    assert_same_rows(
        summary,
        [("P1", 3, morning, noon, 3, 100.0, 1), ("P2", 0, None, None, 0, None, 0)],
    )
    assert_same_rows(
        marts.provider_utilization(encounters), [("DR1", 3, 2, 1, 0, 1, 2.5)]
    )


def test_patient_360_prunes_unused_columns(spark, small_dir, capsys):
    lake = create_silver_lake(spark, small_dir)
    marts.patient_360(
        *(lake.silver(entity).read() for entity in PATIENT_360.inputs)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<patient_id:string>" in plan
    assert "ReadSchema: struct<patient_id:string,observation_value:double>" in plan


def test_patient_resources_round_trip_through_export_and_flatten(spark, tmp_path):
    patients = make_df(spark, PATIENTS.schema, [("P3",), ANN, ("P2",)])
    resources.export_resources(patients, str(tmp_path))
    resources.export_resources(patients, str(tmp_path), limit=2)
    lines = [
        line
        for part in tmp_path.glob("Patient/*.json")
        for line in part.read_text("utf-8").splitlines()
    ]
    documents = {document["id"]: document for document in map(json.loads, lines)}
    assert documents["P1"] == {
        "resourceType": "Patient",
        "id": "P1",
        "name": [{"given": ["Ann"], "family": 'O"Hara'}],
        "gender": "female",
        "birthDate": "1980-02-29",
        "address": [{"city": ANN[5]}],
    }

    (tmp_path / "received").mkdir()
    for patient_id, document in documents.items():
        (tmp_path / "received" / f"{patient_id}.json").write_text(
            json.dumps(document, indent=2)
        )
    flat_df = resources.flatten_resources(
        read_document_folder(spark, str(tmp_path / "received"))
    )
    assert_same_rows(
        flat_df.select("patient_id", *resources.DEMOGRAPHICS),
        [ANN[:-1], ("P2", *[None] * 5)],
    )


def test_extracts_are_readable_by_standard_csv_reader(spark, tmp_path):
    observation = (
        "O1",
        "P1",
        None,
        "spo2",
        97.0,
        "",
        datetime(2026, 3, 8, 2, 30),
        False,
    )
    rows = {PATIENTS: [ANN], ENCOUNTERS: [], OBSERVATIONS: [observation]}
    for _ in range(2):
        extracts.export_extracts(
            spark,
            lambda entity: make_df(spark, entity.schema, rows[entity]),
            str(tmp_path),
        )

    def read_extract(entity):
        (part,) = tmp_path.glob(f"{entity.name}/*.csv")
        with part.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == entity.columns
        return data_rows

    assert read_extract(PATIENTS) == [[*ANN[:4], "1980-02-29", *ANN[5:]]]
    assert read_extract(ENCOUNTERS) == []
    assert read_extract(OBSERVATIONS) == [
        ["O1", "P1", "", "spo2", "97.0", "", "2026-03-08T02:30:00", "False"]
    ]


def test_interrupted_run_resumes_from_failed_task(spark, small_dir, warehouse):
    lake = create_bronze_lake(spark, small_dir)
    with pytest.raises(SimulatedOutage):
        run_bronze_to_gold(lake, FailingWarehouse(warehouse), "nightly/1")
    assert not PATIENT_360.table(lake).exists()
    silver_files = lake.silver(OBSERVATIONS).read().inputFiles()

    for _ in range(2):
        run_bronze_to_gold(lake, warehouse, "nightly/1")

    assert lake.silver(OBSERVATIONS).read().inputFiles() == silver_files
    log = collect_records(read_run_log(lake))
    assert sorted(entry.job_name for entry in log if entry.attempt > 1) == [
        "load_silver_to_warehouse",
        "patient_360",
    ]
    assert len({entry.run_id for entry in log}) == 6 and all(
        entry.started_at <= entry.completed_at for entry in log
    )
    assert_matches_reference_sql(
        warehousing.control_totals(warehouse), small_dir, "load_silver_to_warehouse"
    )
    assert_matches_reference_sql(
        PATIENT_360.table(lake).read(), small_dir, "patient_360"
    )


def test_failed_cleaning_task_blocks_downstream_tasks(spark, small_dir, warehouse):
    lake = create_bronze_lake(spark, small_dir, [PATIENTS, ENCOUNTERS])
    with pytest.raises(FileNotFoundError, match="no bronze observations"):
        run_bronze_to_gold(lake, warehouse)
    expected = [
        ("clean_patients", "SUCCESS"),
        ("clean_encounters", "SUCCESS"),
        ("clean_observations", "FAILED"),
    ]
    assert_same_rows(read_run_log(lake).select("job_name", "status"), expected)
