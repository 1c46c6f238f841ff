"""Test that streams produce the same final tables regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.messy_data import write_dataset
from wardlake.catalog import QUERIES
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table
from wardlake.streaming import queries
from wardlake.streaming.sessions import monitoring_sessions_table

STREAMS = [name for name in QUERIES if name.startswith("stream_")]
SOURCES = ("raw_observations", "raw_encounters", "raw_patients", "landing_files")


def write_source_batch(messy, data_dir, batch_id, of):
    """Write one of `of` batches for each source, alternating ascending and descending landing time by source."""
    for source_index, name in enumerate(SOURCES):
        landed_at_index = list(SCHEMAS[name]).index("landed_at")
        rows = sorted(
            messy.datasets[name],
            key=lambda row: row[landed_at_index],
            reverse=source_index % 2 == 1,
        )
        write_dataset(
            data_dir,
            name,
            rows[len(rows) * batch_id // of : len(rows) * (batch_id + 1) // of],
            part=str(batch_id),
        )


def remove_last_commit(lake):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def restarted(request, splitting_spark, messy, tmp_path_factory):
    """Return futures for each selected stream's final rows after three batches, with the second batch replayed."""

    def run_stream(name, data_dir):
        lake = Lake(splitting_spark, str(data_dir / "lake"))
        for batch_id in range(3):
            write_source_batch(messy, data_dir, batch_id, of=3)
            result_df = QUERIES[name](splitting_spark, str(data_dir), lake)
            if batch_id == 1:
                remove_last_commit(lake)
        return result_df.toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "restarted" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.fixture(scope="module")
def interrupted(request, spark, messy, tmp_path_factory):
    """Return futures for each selected stream's final rows and its failure count in each of two batches.

    In each batch, every table fails once after writing its data files, then once when committing the new version.
    """
    failures_by_lake = {}
    original_write = Table._write
    original_publish = Table._publish

    def fail_once(table, step):
        (failed_steps,) = (
            steps
            for root, steps in list(failures_by_lake.items())
            if table.path.startswith(root)
        )
        if (table.path, step) not in failed_steps:
            failed_steps.add((table.path, step))
            raise OSError("storage went away")

    def failing_write(table, rows, folder, partitioned):
        row_count = original_write(table, rows, folder, partitioned)
        Path(table.path, folder, "_SUCCESS").unlink()
        fail_once(table, "write")
        return row_count

    def failing_publish(table, version):
        if version.files:
            fail_once(table, "switch")
        original_publish(table, version)

    def run_stream(name, data_dir):
        lake = Lake(spark, str(data_dir / "lake"))
        failure_counts = [0, 0]
        for batch_id in range(2):
            write_source_batch(messy, data_dir, batch_id, of=2)
            failures_by_lake[lake.root], result_df = set(), None
            while result_df is None:
                try:
                    result_df = QUERIES[name](spark, str(data_dir), lake)
                except StreamingQueryException as error:
                    assert "storage went away" in str(error)
                    failure_counts[batch_id] += 1
        return result_df.toArrow(), failure_counts

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(
        max_workers=len(names)
    ) as pool:
        patcher.setattr(Table, "_write", failing_write)
        patcher.setattr(Table, "_publish", failing_publish)
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in names
        }


def test_late_reading_merges_sessions_across_months_without_rewriting_other_partitions(
    spark, lake, tmp_path
):
    def ingest_batch(batch_id, *event_times):
        rows = [
            (
                ts,
                "P1",
                None,
                "spo2",
                "97",
                "%",
                ts,
                "False",
                "a.csv",
                datetime(2026, 7, 1),
            )
            for ts in event_times
        ]
        write_dataset(tmp_path, "raw_observations", rows, part=batch_id)
        return queries.stream_monitoring_sessions(spark, str(tmp_path), lake).select(
            "session_start", "readings"
        )

    ingest_batch(
        "1", "2026-01-05T10:00:00", "2026-03-31T23:30:00", "2026-04-01T00:30:00"
    )
    (january_file,) = (
        name
        for name in monitoring_sessions_table(lake).head().files
        if "part=202601" in name
    )
    ingest_batch("2", "2026-04-01T00:00:00")
    sessions_df = ingest_batch("3", "2026-04-01T01:00:00")
    assert_same_rows(
        sessions_df, [(datetime(2026, 1, 5, 10), 1), (datetime(2026, 3, 31, 23, 30), 4)]
    )
    assert january_file in monitoring_sessions_table(lake).head().files


def test_rerun_without_new_files_is_noop(spark, lake, messy_dir):
    queries.stream_land_files(spark, messy_dir, lake)
    version_before = lake.file_registry().head()
    queries.stream_land_files(spark, messy_dir, lake)
    assert lake.file_registry().head() == version_before


def test_late_and_future_dated_readings_are_quarantined(spark, lake, tmp_path):
    event_times = {
        "a week old": "2026-03-01T00:00:00",
        "just taken": "2026-03-08T00:00:00",
        "late": "2026-02-28T23:59:59",
        "future": "2026-03-08T00:00:01",
    }
    source_metadata = ("observations.csv", datetime(2026, 3, 8))
    rows = [
        (name, "P1", None, "spo2", "97", "%", ts, "False", *source_metadata)
        for name, ts in event_times.items()
    ]
    write_dataset(tmp_path, "raw_observations", rows)

    hourly_df = queries.stream_hourly_vitals(spark, str(tmp_path), lake)

    assert_same_rows(
        hourly_df.select("hour_start"),
        [(datetime(2026, 3, 1),), (datetime(2026, 3, 8),)],
    )
    quarantined_df = spark.read.parquet(lake.path("quarantine/untimely_observations"))
    assert_same_rows(quarantined_df.select("observation_id"), [("late",), ("future",)])
