"""Tests for table storage, scratch space and concurrent jobs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows
from tests.frames import make_df
from wardlake.functions.partitions import IDS_PER_RANGE, by_id_range, by_month
from wardlake.session import CSV_LINE_BREAKS, run_concurrently
from wardlake.sources.csv_files import read_csv
from wardlake.sources.scratch import (
    checkpoint,
    shared_folder,
    short_lived_snapshots,
    snapshot,
)
from wardlake.sources.table import Table

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(lake, rows):
    seeded_table = lake.table("100% numbers é", SCHEMA, ["key"])
    seeded_table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    return seeded_table


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "string(id) AS key", "IF(id < 3, 1, raise_error('stopped')) AS value"
    )


def test_replaced_table_is_plain_parquet(spark, table, rows):
    table.upsert(rows(("a", 9)))
    assert table.replace(rows(("z", 0))) == 1
    assert_same_rows(table.read(), [("z", 0)])
    assert_same_rows(spark.read.parquet(table.path), [("z", 0)])


def test_upsert_replaces_or_deletes_all_rows_for_key(table, rows):
    original_df = table.read()
    table.upsert(rows(("a", 10), ("a", 11), (None, 12)))
    table.upsert(rows(("c", 4), (None, 13)), dropping=rows(("b", 0), ("c", 0)))
    assert_same_rows(table.read(), [("a", 10), ("a", 11), ("c", 4), (None, 13)])
    assert_same_rows(original_df, [("a", 1), ("b", 2), (None, 3)])


def test_small_merge_reads_and_writes_only_affected_partitions(lake, rows):
    table = lake.table("ranges", SCHEMA, ["key"], by_id_range("key")).create()
    keys = [f"E{i * IDS_PER_RANGE}" for i in range(3)]
    table.merge(rows(*((key, 0) for key in keys)))
    unaffected_files = {
        Path(table.path, name): b""
        for name in table.head().files
        if "part=1/" not in name
    }
    assert len(unaffected_files) == 2

    def swap_contents():
        for path, content in unaffected_files.items():
            unaffected_files[path] = path.read_bytes()
            path.write_bytes(content)

    # Truncate the other partitions' files during the merge so that reading them would fail.
    swap_contents()
    table.merge(rows((keys[1], 7)))
    swap_contents()
    assert_same_rows(table.read(), zip(keys, (0, 7, 0)))


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(rows(), dropping=rows(("a", 0), ("b", 0)))
    table.append(rows(("a", 5)))
    table.merge(rows(("b", 6)))
    assert_same_rows(table.read(), [("a", 5), ("b", 6), (None, 3)])


def test_modified_table_is_read_without_join(table, rows, capsys):
    table.upsert(rows(("c", 4)), dropping=rows(("b", 0)))
    table.merge(rows(("a", 7), ("d", 5)))
    table.read().explain()
    assert "Join" not in capsys.readouterr().out
    assert table.read().count() == 4


def test_merge_returns_only_changed_rows(table, rows):
    change = table.merge(rows(("a", 1), ("b", 20), ("c", 30)))
    assert_same_rows(
        change.rows.selectExpr("key", "previous.value"), [("b", 2), ("c", None)]
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 20), ("c", 30), (None, 3)])


def test_merge_applies_update_expressions_and_condition(table, rows):
    update_exprs = {"value": col("value") + col("previous.value")}
    table.merge(
        rows(("a", 5), ("b", -5), ("c", -1)), update=update_exprs, when=col("value") > 0
    )
    assert_same_rows(table.read(), [("a", 6), ("b", 2), ("c", -1), (None, 3)])


def test_failed_upsert_leaves_table_unchanged(spark, table, rows):
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(spark))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), (None, 3)])
    table.upsert(rows(("a", 7)))
    assert_same_rows(table.read(), [("a", 7), ("b", 2), (None, 3)])


def test_failed_replace_is_not_treated_as_empty_table(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError, match="did not finish"):
        table.create()


def test_compaction_writes_plain_parquet_and_preserves_rows_and_metadata(
    spark, table, rows
):
    table.upsert(rows(("a", 7)), dropping=rows(("b", 0)), note={"applied": 1})
    version_before = table.head()
    table.compact()
    for df in (table.read(), spark.read.parquet(table.path)):
        assert_same_rows(df, [("a", 7), (None, 3)])
    assert (table.head().stamp, table.note()) == (
        version_before.stamp,
        version_before.note,
    )
    assert not Path(table.path, "_changes").exists()


def test_failed_compaction_completes_on_retry(spark, table, rows, monkeypatch):
    table.upsert(rows(("a", 7)))
    original_write = Table._write

    def fail_write_to_table(target, df, *args, **kwargs):
        return original_write(
            target, make_failing_df(spark) if target == table else df, *args, **kwargs
        )

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="stopped"):
        patcher.setattr(Table, "_write", fail_write_to_table)
        table.compact()
    with pytest.raises(FileNotFoundError, match="did not finish"):
        table.create()
    table.compact()
    assert_same_rows(table.read(), [("a", 7), ("b", 2), (None, 3)])


def test_replace_and_external_overwrite_change_version_stamp(table, rows):
    stamps = {table.head().stamp}
    table.replace(rows(("a", 1)))
    for _ in range(2):
        stamps.add(table.head().stamp)
        rows(("a", 2)).write.mode("overwrite").parquet(table.path)
    assert len(stamps | {table.head().stamp}) == 4
    assert_same_rows(table.read(), [("a", 2)])


def test_commit_from_stale_version_is_rejected(table, rows):
    stale_version = table.head()
    table.append(rows(("early", 0)))
    with pytest.raises(FileExistsError):
        table.switch(stale_version, [])


def test_append_unseen_deduplicates_redelivered_rows(spark, lake):
    schema = {"key": "string", "at": "timestamp_ntz"}
    table = lake.table("events", schema, partition=by_month("at")).create()
    events = [
        ("a", datetime(2026, 1, 1)),
        ("a", datetime(1970, 1, 1)),
        (None, None),
        ("b", datetime(2026, 1, 1)),
    ]
    for batch in (events[:3] * 2, events[1:], [], events):
        table.append_unseen(make_df(spark, schema, batch))
    assert_same_rows(table.read(), events)


@pytest.mark.parametrize("store", [checkpoint, snapshot])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    materialized = store(spark.range(5), top=F.max("id"))
    assert (
        materialized.count,
        materialized.metrics["top"],
        materialized.rows.count(),
    ) == (5, 4, 5)
    assert set(checkpoint_dir.glob("*/*")) - paths_before


def test_only_short_lived_snapshots_are_deleted_on_exit(spark):
    persistent = snapshot(spark.range(3))
    with short_lived_snapshots(spark):
        (temporary,) = run_concurrently(spark, [lambda: snapshot(persistent.rows)])
        files = [
            Path(uri.removeprefix("file://")) for uri in temporary.rows.inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and persistent.rows.count() == 3


def test_csv_without_multiline_records_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(["key,value", *(f"k,{i}" for i in range(1000))])
    )
    session = spark.newSession()
    session.conf.set(CSV_LINE_BREAKS, "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = read_csv(session, str(tmp_path), SCHEMA)
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert_same_rows(df, [("k", i) for i in range(1000)])


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
