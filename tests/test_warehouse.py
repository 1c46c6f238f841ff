"""Tests for the catalog and JDBC warehouses. JDBC tests use the embedded Derby database that ships with Spark."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.frames import make_df
from wardlake.entities import ENTITIES
from wardlake.plans import warehousing
from wardlake.plans.workspaces import create_silver_lake
from wardlake.sources.warehouse import CatalogWarehouse, JdbcWarehouse

VISITS_SCHEMA = "visit_id int, seen_at timestamp_ntz"
SEEN_AT = datetime(2026, 3, 8, 2, 30, 0, 123456)


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def relational(spark, url):
    return JdbcWarehouse(spark, url, {"numPartitions": "1"})


@pytest.fixture
def atomic(spark, url):
    return JdbcWarehouse(spark, url, {"numPartitions": "1"}, atomic=True)


@pytest.fixture
def catalog(spark):
    with CatalogWarehouse.scratch(spark) as warehouse:
        yield warehouse


@pytest.fixture(params=["catalog", "relational", "atomic"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_view_reflects_reload_without_being_recreated(spark, warehouse):
    assert (
        warehouse.load(
            "visits", make_df(spark, VISITS_SCHEMA, [(1, SEEN_AT), (2, None)])
        )
        == 2
    )
    for _ in range(2):
        warehouse.create_view("visit_times", "visits", ["seen_at"])
    assert (
        warehouse.load(
            "visits",
            make_df(spark, VISITS_SCHEMA, [(3, SEEN_AT)]).select("seen_at", "visit_id"),
        )
        == 1
    )
    assert_same_rows(warehouse.read("visits"), [(3, SEEN_AT)])
    assert_same_rows(warehouse.read("visit_times"), [(SEEN_AT,)])
    assert warehouse.load("visits", make_df(spark, VISITS_SCHEMA, [])) == 0
    assert warehouse.read("visit_times").isEmpty()


def test_messy_data_and_marts_round_trip_through_jdbc(spark, messy_dir, relational):
    lake = create_silver_lake(spark, messy_dir)
    for entity in ENTITIES:
        relational.load(entity.warehouse_table, lake.silver(entity).read())
        assert_matches_reference_sql(
            relational.read(entity.warehouse_table), messy_dir, f"clean_{entity.name}"
        )
    warehousing.publish_staging_views(relational)
    warehousing.build_patient_summary(relational)
    assert_matches_reference_sql(
        relational.read("patient_summary"), messy_dir, "patient_summary"
    )


@pytest.mark.parametrize(
    "key", ["nullif(id, 7)", "concat('O', chr(39), nullif(id, 7))"]
)
def test_jdbc_read_is_partitioned_across_tasks(spark, url, relational, key):
    source_df = spark.range(100).selectExpr(f"{key} AS name", "id")
    relational.load("names", source_df)
    result_df = JdbcWarehouse(spark, url, rows_per_task=25).read("names")
    assert_same_rows(result_df, source_df)
    assert_same_rows(
        result_df.groupBy(spark_partition_id()).count().select("count"),
        [(26,), (25,), (25,), (24,)],
    )


def test_failed_jdbc_load_preserves_existing_rows(spark, relational):
    relational.load("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        relational.load(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
        )
    assert_same_rows(relational.read("numbers"), [(0,), (1,)])
    relational.load("numbers", spark.range(1))
    assert_same_rows(relational.read("numbers"), [(0,)])


def test_jdbc_load_deduplicates_rows_from_retried_task(spark, relational, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    assert relational.load("numbers", spark.range(3)) == 3
    assert_same_rows(relational.read("numbers"), [(0,), (1,), (2,)])


def test_new_catalog_discovers_tables_and_views_from_previous_application(
    spark, catalog
):
    catalog.load("visits", make_df(spark, VISITS_SCHEMA, [(1, SEEN_AT)]))
    catalog.create_view("visit_ids", "visits", ["visit_id"])
    new_catalog = CatalogWarehouse(spark, "later_application", catalog.location)
    assert_same_rows(new_catalog.read("visit_ids"), [(1,)])


def test_scratch_warehouse_drops_database_on_exit(spark):
    with CatalogWarehouse.scratch(spark) as warehouse:
        warehouse.load("numbers", spark.range(2))
        numbers_df = warehouse.read("numbers")
    assert not spark.catalog.databaseExists(warehouse.database)
    assert_same_rows(numbers_df.where("id > 0"), [(1,)])
