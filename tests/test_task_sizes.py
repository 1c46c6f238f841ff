"""Test that rebuilds scale their task count with input size. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.frames import make_raw_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.plans.drill import run_restart_drill
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.silver import clean, read_bronze, write_bronze_extract
from wardlake.session import CSV_LINE_BREAKS, csv_line_breaks, shuffle_partitions
from wardlake.sources.lake import Lake
from wardlake.sources.warehouse import CatalogWarehouse

BYTES_PER_TASK = 8192
MIN_BYTES_PER_ROW = 4


@pytest.fixture
def narrow_lake(spark, tmp_path):
    """Return a lake whose session defaults to running all work in a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.wardlake.taskBytes", str(BYTES_PER_TASK))
    return Lake(session, str(tmp_path / "lake"))


@pytest.mark.parametrize("count", [3_000, 12_000])
def test_resumed_run_keeps_rows_per_task_bounded_as_input_grows(narrow_lake, count):
    lake = narrow_lake
    ids = [f"{i:06}" for i in range(count)]
    rows_by_entity = {
        PATIENTS: [(f"P{n}",) for n in ids],
        ENCOUNTERS: [(f"E{n}", f"P{n}") for n in ids],
        OBSERVATIONS: [
            (f"O{n}", f"P{n}", f"E{n}", "spo2", value)
            for n in ids
            for value in ("98", "97")
        ],
    }
    for entity, rows in rows_by_entity.items():
        write_bronze_extract(lake, entity, make_raw_df(lake.spark, entity, *rows))
    with CatalogWarehouse.scratch(lake.spark) as warehouse:
        run_restart_drill(lake, warehouse, "drill")

    gold_table = PATIENT_360.table(lake)
    assert_same_rows(
        gold_table.read().drop(*PATIENTS.attributes),
        [(f"P{n}", 1, 1, 97.0) for n in ids],
    )
    for table in (*map(lake.silver, rows_by_entity), gold_table):
        rows_per_task = [
            pq.read_metadata(file).num_rows for file in Path(table.path).glob("part-*")
        ]
        assert sum(rows_per_task) == count
        assert max(rows_per_task) <= BYTES_PER_TASK / MIN_BYTES_PER_ROW


def test_sizing_splits_scan_and_still_deduplicates_hot_key_before_shuffle(
    narrow_lake, capsys
):
    raw_df = make_raw_df(
        narrow_lake.spark, PATIENTS, *(("P1", f"name {i}") for i in range(12_000))
    )
    write_bronze_extract(narrow_lake, PATIENTS, raw_df.repartition(4))
    bronze_df = read_bronze(narrow_lake.sized_for(narrow_lake.path("bronze")), PATIENTS)
    assert bronze_df.rdd.getNumPartitions() == 4
    clean(bronze_df, PATIENTS).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_sizing_inherits_caller_config_without_modifying_it(narrow_lake):
    caller_session = narrow_lake.spark
    caller_session.conf.set(CSV_LINE_BREAKS, "false")
    caller_session.conf.set("spark.sql.shuffle.partitions", "500")
    caller_session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    narrow_lake.folder("bronze").write("patients.csv", bytes(100_000))
    original_conf = caller_session.conf.getAll
    sized_session = narrow_lake.sized_for(
        narrow_lake.path("bronze/patients.csv"), narrow_lake.path("missing")
    ).spark
    assert (
        sized_session is not caller_session
        and caller_session.conf.getAll == original_conf
    )
    assert (csv_line_breaks(sized_session), shuffle_partitions(sized_session)) == (
        False,
        500,
    )
    assert sized_session.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
