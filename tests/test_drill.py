"""Tests for the storage footprint of a restart drill. All rows are synthetic."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.frames import make_raw_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.plans.drill import run_restart_drill
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.silver import write_bronze_extract
from wardlake.sources.warehouse import CatalogWarehouse


def test_resumed_run_uses_less_total_storage_than_raw_csv(spark, lake, tmp_path):
    observations = [
        (f"O{n:08}", "P1", "E1", "spo2", "97", "%", "2026-03-01T06:00:00", "False")
        for n in range(10_000)
    ]
    for entity, rows in {
        PATIENTS: [("P1",)],
        ENCOUNTERS: [("E1", "P1")],
        OBSERVATIONS: observations,
    }.items():
        write_bronze_extract(lake, entity, make_raw_df(spark, entity, *rows))
    with CatalogWarehouse.scratch(spark) as warehouse:
        run_restart_drill(lake, warehouse, "drill")

    assert_same_rows(
        PATIENT_360.table(lake).read().drop(*PATIENTS.attributes),
        [("P1", 1, 10_000, 97.0)],
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    assert (
        0
        < stored_bytes
        < sum(len(",".join(observation)) for observation in observations) / 2
    )
