"""Tests for ingestion from the landing folder into bronze. All file contents are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.frames import DEFAULT_LANDED_AT, make_df, make_landing_files_df
from wardlake.entities import OBSERVATIONS, PATIENTS
from wardlake.functions import csv_text
from wardlake.plans import deliveries, ingest
from wardlake.plans.silver import read_bronze
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.lake import AREAS
from wardlake.sources.landing import _readings, ingest_to_bronze, read_chunks
from wardlake.sources.table import Table


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    (folder / "archive").mkdir(parents=True)
    return folder


def read_ingested_files(lake):
    return ingest.ingested_files(lake).select(
        "file_name", "file_format", "row_count", "in_bronze"
    )


def test_every_top_level_file_is_stored_registered_and_counted(lake, landing):
    texts = {
        "patients.csv": '﻿patient_id,city\r\nP1,"two\nlines"\r\n\r\nP2,Ünï',
        "header only.csv": "patient_id\n",
        "empty.csv": "",
        ".hidden": "x",
        "_manifest.json": "{}",
    }
    for name, text in {**texts, "archive/old.csv": "a\n1\n"}.items():
        (landing / name).write_bytes(text.encode())

    ingest.ingest_folder(lake, str(landing))

    assert all(lake.folder(area).exists() for area in AREAS)
    for name, object_path in collect_rows(
        ingest.ingested_files(lake).select("file_name", "object_path")
    ):
        assert Path(lake.path(object_path)).read_bytes() == texts[name].encode()
    expected_metadata = [("csv", 2), ("csv", 0), ("csv", 0), ("", 1), ("json", 1)]
    assert_same_rows(
        read_ingested_files(lake),
        [(name, *meta, True) for name, meta in zip(texts, expected_metadata)],
    )


def test_daily_run_ingests_only_new_and_changed_files(lake, landing):
    for name in ("patients_a.csv", "patients_b.csv"):
        (landing / name).write_text(f"patient_id\n{name}\n")
        os.utime(landing / name, (0, 0))
    ingest.ingest_folder(lake, str(landing))
    deliveries.unpack_bronze_files(lake, [PATIENTS])

    (landing / "patients_b.csv").write_text("city,patient_id\nPortham,P2\nElmby,P3\n")
    for _ in range(2):
        ingest.ingest_folder(lake, str(landing))
        deliveries.unpack_bronze_files(lake, [PATIENTS])

    expected_versions = [
        ("patients_a.csv", 1, True),
        ("patients_b.csv", 1, False),
        ("patients_b.csv", 2, True),
    ]
    assert_same_rows(read_ingested_files(lake).drop("file_format"), expected_versions)
    expected_patients = [("patients_a.csv", None), ("P2", "Portham"), ("P3", "Elmby")]
    assert_same_rows(
        read_bronze(lake, PATIENTS).select("patient_id", "city"), expected_patients
    )


def test_failed_ingest_leaves_no_audit_rows_and_can_be_retried(
    spark, lake, monkeypatch
):
    files_df = make_landing_files_df(spark, (1, "a.csv", "x\n1\n"))
    original_stage = Table.stage

    def fail_on_ingestion_log(table, rows, folder):
        if table.path.endswith("ingestion_log"):
            raise OSError("disk full")
        return original_stage(table, rows, folder)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "stage", fail_on_ingestion_log)
        ingest.ingest(lake, files_df)
    assert (
        lake.file_registry().read().isEmpty() and lake.ingestion_log().read().isEmpty()
    )

    ingest.ingest(lake, files_df)
    assert_same_rows(read_ingested_files(lake), [("a.csv", "csv", 1, True)])


def test_large_file_records_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = "\n".join(["patient_id", *map(str, range(1, 40_001))])
    records_df = deliveries.read_records(
        make_landing_files_df(session, (1, "patients.csv", text)), PATIENTS
    )
    rows = collect_rows(
        records_df.selectExpr("record_number", "patient_id", "spark_partition_id()")
    )
    assert sorted(row[:2] for row in rows) == [(i, str(i)) for i in range(1, 40_001)]
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_files_of_any_size_and_type_are_ingested_and_read_in_chunks(lake, landing):
    cities = {f"P{i}": f'a,\n"{i}"' for i in range(200)}
    lines = [
        f'{patient_id},"{city.replace(chr(34), 2 * chr(34))}"'
        for patient_id, city in cities.items()
    ]
    contents = {
        "patients.csv": "\r\n".join(["patient_id,city", *lines]).encode(),
        "big.gz": os.urandom(100_000),
    }
    for name, content in {
        **contents,
        "patients": b"named like a folder of the lake",
    }.items():
        (landing / name).write_bytes(content)

    assert ingest.ingest_folder(lake, str(landing), chunk_bytes=101) == 3
    deliveries.unpack_bronze_files(lake, [PATIENTS])

    assert all(
        Path(lake.root, "bronze", name).read_bytes() == content
        for name, content in contents.items()
    )
    assert_same_rows(
        read_ingested_files(lake).select("row_count"), [(200,), (1,), (1,)]
    )
    assert (
        max(
            len(text)
            for (text,) in collect_rows(
                deliveries.bronze_texts(lake).select("file_text")
            )
        )
        < 150
    )
    assert_same_rows(
        read_bronze(lake, PATIENTS).select("patient_id", "city"), cities.items()
    )
    records_df = (
        lake.bronze_records(PATIENTS).read().select("record_number", "patient_id")
    )
    assert_same_rows(records_df, enumerate(cities, 1))


@pytest.mark.parametrize("chunk_bytes", [3, 11, 1000])
def test_chunked_parsing_matches_whole_file_parsing(spark, lake, chunk_bytes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", ",", '"', '""', "\n", "\r\n", "\r", " "], k=25))
        for _ in range(2000)
    ]
    texts += ["\ufeff" + text.replace("a", "Å") for text in texts[:200]]
    files_df = make_df(
        spark,
        SCHEMAS["landing_files"],
        [(i, f"{i}.csv", DEFAULT_LANDED_AT, text) for i, text in enumerate(texts)],
    )
    records_col = csv_text.records("file_text")
    bronze_uri = lake.create().folder("bronze").uri
    expected = dict(collect_rows(files_df.select("file_id", records_col)))

    bronze_df = ingest_to_bronze(
        files_df.withColumn("newest", lit(True)), bronze_uri, chunk_bytes=chunk_bytes
    ).checkpoint()

    assert_same_rows(
        bronze_df.select("file_id", "row_count"),
        [(file_id, len(rows[1:])) for file_id, rows in expected.items()],
    )
    actual = {file_id: rows[:1] for file_id, rows in expected.items()}
    for file_id, offset, rows in sorted(
        collect_rows(
            read_chunks(bronze_df, bronze_uri).select(
                "file_id", "records_before", records_col
            )
        )
    ):
        assert (rows[:1], offset) == (expected[file_id][:1], len(actual[file_id][1:]))
        actual[file_id] += rows[1:]
    assert actual == expected


def test_large_file_record_counting_is_distributed_across_partitions(
    spark, lake, landing, monkeypatch
):
    (landing / "patients.csv").write_text(
        "patient_id,city\n" + 'P1,"two\nlines"\n' * 20_000
    )
    partition_sizes = []

    def capture_partition_sizes(chunks_df):
        partition_sizes.extend(
            collect_rows(
                chunks_df.groupBy(spark_partition_id()).agg(
                    F.sum(octet_length("content"))
                )
            )
        )
        return _readings(chunks_df)

    monkeypatch.setattr("wardlake.sources.landing._readings", capture_partition_sizes)
    ingest.ingest_folder(lake, str(landing), chunk_bytes=1000)
    assert_same_rows(read_ingested_files(lake), [("patients.csv", "csv", 20_000, True)])
    assert (
        max(size for _, size in partition_sizes)
        < (landing / "patients.csv").stat().st_size / 3
    )


def test_redelivered_file_replaces_only_its_own_records(spark, lake):
    header = "observation_id,patient_id\n"
    files = [
        (1, "observations_a.csv", f"{header}O1,P1\nO2\n"),
        (2, "observations_b.csv", f"{header}O3,P1\nO4,P1,x\n"),
    ]
    deliveries.store_records(lake, OBSERVATIONS, make_landing_files_df(spark, *files))
    deliveries.store_records(
        lake,
        OBSERVATIONS,
        make_landing_files_df(spark, (3, "observations_a.csv", header)),
    )
    stored_df = deliveries.read_stored_records(lake, OBSERVATIONS).select(
        "observation_id", "well_formed"
    )
    assert_same_rows(stored_df, [("O3", True), ("O4", False)])
