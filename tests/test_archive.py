"""Tests for ingesting redelivered files after an archive restore. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.frames import DEFAULT_LANDED_AT, make_df, make_landing_files_df
from wardlake.entities import PATIENTS
from wardlake.plans.deliveries import restore_records, store_records
from wardlake.sources import table
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.scratch import measured
from wardlake.sources.warehouse import CatalogWarehouse

JANUARY, FEBRUARY, MARCH = (f"patients_site1_20260{month}01.csv" for month in (1, 2, 3))


@pytest.fixture
def records(spark, lake):
    archived = {"P1": JANUARY, "P2": FEBRUARY, "P3": FEBRUARY, "P4": MARCH}
    rows = [
        {"patient_id": key, "source_file": name, "landed_at": DEFAULT_LANDED_AT}
        for key, name in archived.items()
    ]
    restore_records(
        lake, PATIENTS, make_df(spark, SCHEMAS["raw_patients"], rows).coalesce(1)
    )
    return lake.bronze_records(PATIENTS)


def test_redelivered_file_does_not_shuffle_archive(
    spark, lake, records, monkeypatch, capsys
):
    archive_files = set(records.read().inputFiles())
    plans = []

    def capture_plan_and_measure(df):
        if archive_files & set(df.inputFiles()):
            df.explain()
            plans.append(capsys.readouterr().out)
        return measured(df)

    monkeypatch.setattr(table, "measured", capture_plan_and_measure)
    store_records(
        lake, PATIENTS, make_landing_files_df(spark, (1, FEBRUARY, "patient_id\nP5\n"))
    )
    (plan,) = plans
    assert "partitioning" not in plan.lower()
    assert_same_rows(records.read().select("patient_id"), [("P1",), ("P4",), ("P5",)])


def test_copied_archive_rows_can_still_be_replaced_and_compacted(spark, lake, records):
    store_records(
        lake, PATIENTS, make_landing_files_df(spark, (1, FEBRUARY, "patient_id\nP5\n"))
    )
    store_records(
        lake,
        PATIENTS,
        make_landing_files_df(spark, (2, FEBRUARY, "patient_id\nP6\n"), (3, MARCH, "")),
    )
    assert_same_rows(records.read().select("patient_id"), [("P1",), ("P6",)])
    records.compact()
    assert_same_rows(records.read([202601]).select("patient_id"), [("P1",)])


def test_lake_and_warehouse_use_zstd_compression(spark, records):
    with CatalogWarehouse.scratch(spark) as warehouse:
        warehouse.load("records", records.read())
        for directory in (records.path, warehouse.location.removeprefix("file:")):
            (file,) = Path(directory).rglob("*.parquet")
            assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
