"""Run batch jobs on a data folder, using a temporary lake or warehouse.

Each function returns its job's output. To persist the tables, call the underlying jobs with your own ``Lake``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS, Entity
from wardlake.plans import (
    backfill,
    deliveries,
    extracts,
    ingest,
    merges,
    resources,
    warehousing,
)
from wardlake.plans.daily import run_daily
from wardlake.plans.drill import run_restart_drill
from wardlake.plans.full_run import run_bronze_to_gold
from wardlake.plans.gold import (
    PATIENT_360,
    PATIENT_SUMMARY,
    PROVIDER_UTILIZATION,
    GoldTable,
)
from wardlake.plans.inputs import load_dataset, raw_rows, raw_tables, silver_rows
from wardlake.plans.run_log import read_run_log
from wardlake.plans.silver import filter_landed_between, rebuild_silver
from wardlake.plans.workspaces import (
    create_bronze_lake,
    loaded_warehouse,
    create_silver_lake,
)
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import scratch_path
from wardlake.sources.warehouse import CatalogWarehouse

REFRESH_CUTOFF = datetime(2026, 6, 24)


def ingest_landing_files(
    spark: SparkSession, data_dir: str, source_name: str = ingest.DEFAULT_SOURCE
) -> DataFrame:
    """Copy the landed files to bronze, register each one and log its row count.

    The result is the ingestion audit trail, with one row per top-level file. CSV files are logged with their data
    record count and all other files with a count of one. If a file name is delivered twice, both deliveries are
    registered, and ``in_bronze`` flags the newer one.
    """
    lake = Lake.scratch(spark)
    ingest.ingest(lake, load_dataset(spark, data_dir, "landing_files"), source_name)
    return ingest.ingested_files(lake)


def read_landed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed observation files into bronze using each file's header, and quarantine malformed records.

    Sites reorder, add and drop columns, so fields are matched by name. The result has one untrimmed row per record
    in the latest delivery of each file name. A record whose field count differs from its header is quarantined,
    since its values may have shifted into the wrong columns.
    """
    lake = Lake.scratch(spark)
    deliveries.store_records(
        lake, OBSERVATIONS, load_dataset(spark, data_dir, "landing_files")
    )
    return deliveries.read_stored_records(lake, OBSERVATIONS)


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze patients into silver.

    Raw rows are staged as bronze CSV and processed by the standard silver job. Rows are deduplicated by patient id,
    strings are trimmed, and birth dates are parsed or set to null.
    """
    return _build_and_read_silver(spark, data_dir, PATIENTS)


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze encounters into silver.

    Raw rows are staged as bronze CSV and processed by the standard silver job. Rows are deduplicated by encounter id
    and must have a patient id. Suspect rows, such as a discharge before admission, are kept for the quality reports.
    """
    return _build_and_read_silver(spark, data_dir, ENCOUNTERS)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze observations into silver.

    The raw rows are staged as bronze CSV and go through the same job as in a lake. One row per observation id
    remains, provided it names a patient. Device faults such as 999 are numbers and stay; text such as 'ERR' becomes
    null.
    """
    return _build_and_read_silver(spark, data_dir, OBSERVATIONS)


def _build_and_read_silver(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    lake = create_bronze_lake(spark, data_dir, [entity])
    rebuild_silver(lake, entity)
    return lake.silver(entity).read()


def load_silver_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver tables into the warehouse and return control totals for reconciliation.

    The totals, one row per table, are read back from the warehouse: row, distinct patient, null and character counts,
    plus the time range. A load that drops rows, truncates strings or shifts timestamps changes at least one of them.
    """
    with CatalogWarehouse.scratch(spark) as warehouse:
        warehousing.load_silver(create_silver_lake(spark, data_dir), warehouse)
        return warehousing.control_totals(warehouse)


def patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold patient table from the silver tables.

    The result has one row per silver patient, with demographics, encounter and observation counts, and the average
    of all their observation values. Patients with no encounters or observations have zero counts.
    """
    lake = create_silver_lake(spark, data_dir)
    PATIENT_360.rebuild(lake)
    return PATIENT_360.table(lake).read()


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and profile their columns.

    The marts read these views rather than the tables, which insulates them from table schema changes. The
    report has one row per view and column, with the column's position and the number of populated rows.
    """
    with loaded_warehouse(spark, data_dir) as warehouse:
        warehousing.publish_staging_views(warehouse)
        return warehousing.describe_staging_views(warehouse)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient mart in the warehouse.

    This analytics table has one row per patient. It extends ``patient_360`` with the first and last admission
    times and the number of observations flagged as abnormal by the source.
    """
    with loaded_warehouse(spark, data_dir) as warehouse:
        warehousing.publish_staging_views(warehouse)
        warehousing.build_patient_summary(warehouse)
        return warehouse.read("patient_summary")


def provider_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider mart in the warehouse.

    This analytics table has one row per provider, with encounter counts (total and by type), an exact distinct
    patient count, and the average length of stay in hours. Encounters without a provider are excluded.
    """
    with loaded_warehouse(spark, data_dir, [ENCOUNTERS]) as warehouse:
        warehousing.publish_staging_views(warehouse, [ENCOUNTERS])
        warehousing.build_provider_utilization(warehouse)
        return warehouse.read("provider_utilization")


def bronze_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the bronze CSV sources to the gold patient table.

    The three cleaning tasks run concurrently, followed by the warehouse load and the gold rebuild. The result is the
    stored ``patient_360`` table.
    """
    lake = create_bronze_lake(spark, data_dir)
    with CatalogWarehouse.scratch(spark) as warehouse:
        run_bronze_to_gold(lake, warehouse)
    return PATIENT_360.table(lake).read()


def landing_to_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the landed files to the tested marts, and return the patient mart.

    Bronze is seeded with the raw rows, and a landed file replaces the rows with the same file name. ``gate_passed``
    indicates whether silver passed the data quality gate; the mart is returned either way.
    """
    lake = Lake.scratch(spark)
    raw_by_entity = raw_tables(spark, data_dir)
    map_concurrently(
        spark,
        raw_by_entity,
        lambda entity: deliveries.restore_records(lake, entity, raw_by_entity[entity]),
    )
    with CatalogWarehouse.scratch(spark) as warehouse:
        checks = run_daily(
            lake,
            warehouse,
            partial(
                ingest.ingest, lake, load_dataset(spark, data_dir, "landing_files")
            ),
        )
        gate_passed = checks.expectations.first().gate_passed
        return warehouse.read("patient_summary").withColumn(
            "gate_passed", lit(gate_passed)
        )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: interrupt a run during its warehouse load, resume it, and return the run log.

    This verifies, ahead of a real outage, that a restart skips completed tasks. The log has one row per attempt and
    started task, with the number of rows written or the error message.
    """
    lake = create_bronze_lake(spark, data_dir)
    with CatalogWarehouse.scratch(spark) as warehouse:
        run_restart_drill(lake, warehouse, "drill")
    return read_run_log(lake, "drill").select(
        "attempt", "job_name", "status", "records_processed", "error_message"
    )


def export_patient_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every silver patient as a nested JSON resource, and read the documents back.

    The documents follow the FHIR Patient structure so that other clinical systems can ingest them. Each has one name
    and one address; the source system is internal and is not exported.
    """
    path = scratch_path(spark, "resources")
    resources.export_resources(silver_rows(spark, data_dir, PATIENTS), path)
    exported = resources.read_exported_resources(spark, path)
    return exported.withColumnsRenamed(
        {"resourceType": "resource_type", "birthDate": "birth_date"}
    )


def export_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three silver tables as CSV extracts, and read the encounters back.

    The extracts use the same layout as the sites' source files, so they can feed another lake or a CSV-only tool.
    The format does not distinguish nulls from empty strings, so both are read back as null.
    """
    folder = scratch_path(spark, "extracts")
    extracts.export_extracts(spark, partial(silver_rows, spark, data_dir), folder)
    return extracts.read_extract(spark, folder, ENCOUNTERS)


def flatten_patient_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the received Patient documents to patient rows.

    Each valid Patient document with an id produces one row, using its first name and address entries. A malformed
    field nulls only the columns derived from it. ``validate_patient_resources`` reports why documents were dropped.
    """
    flattened = resources.flatten_resources(
        load_dataset(spark, data_dir, "patient_documents")
    )
    return flattened.select("document_id", "patient_id", *resources.DEMOGRAPHICS)


def upsert_file_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the file registry to one row per object and merge the landed files into it.

    Legacy ingestion jobs re-registered files on every run, so the registry overcounts deliveries. The result has each
    object's first and last seen timestamps and the number of distinct timestamps at which it was seen.
    """
    lake = Lake.scratch(spark)
    registrations, files = (
        load_dataset(spark, data_dir, name)
        for name in ("raw_file_registry", "landing_files")
    )
    merges.upsert_object_registry(lake, registrations, files)
    return merges.object_registry(lake).read()


def upsert_landed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed encounter files into silver and label the changes.

    Encounters are delivered open, then closed, then corrected, so the latest well-formed record per id replaces the
    entire silver row. The result is the merged table, with each row labeled inserted, updated or unchanged.
    """
    lake = create_silver_lake(spark, data_dir, [ENCOUNTERS])
    change = merges.upsert_deliveries(
        lake, ENCOUNTERS, load_dataset(spark, data_dir, "landing_files")
    )
    return merges.with_change_labels(lake.silver(ENCOUNTERS), change)


def merge_patient_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the received Patient documents into silver and label the changes.

    Documents are often partial, so the latest document per id updates only the fields it provides. The result is
    the merged table, with each row labeled inserted, updated or unchanged.
    """
    lake = create_silver_lake(spark, data_dir, [PATIENTS])
    change = merges.merge_resources(
        lake, load_dataset(spark, data_dir, "patient_documents")
    )
    return merges.with_change_labels(lake.silver(PATIENTS), change)


def refresh_patient_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the patient mart as of the cutoff, refresh it incrementally, and return it with the previous counts.

    New rows are added to running totals and superseded rows are subtracted, and only affected patients are written.
    The result matches a full rebuild. The previous counts are null for new patients.
    """
    old = (
        "total_encounters AS previous_encounters",
        "total_observations AS previous_observations",
    )
    return _refresh_and_compare(spark, data_dir, PATIENT_SUMMARY, cutoff, old)


def refresh_provider_utilization(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the provider mart as of the cutoff, refresh it incrementally, and return it with the previous counts.

    Running totals per provider and patient keep the distinct patient count and average length of stay exact without
    a full recompute. Providers with no remaining encounters are deleted. The result matches a full rebuild.
    """
    old = (
        "total_encounters AS previous_encounters",
        "total_patients_served AS previous_patients_served",
    )
    return _refresh_and_compare(spark, data_dir, PROVIDER_UTILIZATION, cutoff, old)


def _refresh_and_compare(
    spark: SparkSession,
    data_dir: str,
    mart: GoldTable,
    cutoff: datetime,
    old: Sequence[str],
) -> DataFrame:
    lake = Lake.scratch(spark)
    raw_by_entity = {
        entity: raw_rows(spark, data_dir, entity) for entity in mart.inputs
    }
    mart.apply_landed(lake, raw_by_entity, before=cutoff)
    previous_counts = mart.table(lake).read().selectExpr(mart.key, *old)
    mart.apply_landed(lake, raw_by_entity)
    return mart.table(lake).read().join(previous_counts, mart.key, "left")


def backfill_late_observations(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Partition observations by day as of the cutoff, backfill late-arriving rows, and report the rewritten days.

    Observations can arrive weeks after they were recorded. Each changed day is listed with its added and removed row
    counts, so downstream jobs know what to reprocess. Observations without a timestamp are grouped as a separate day.
    """
    lake = Lake.scratch(spark)
    raw = raw_rows(spark, data_dir, OBSERVATIONS)
    backfill.store_by_day(lake, filter_landed_between(raw, before=cutoff))
    return backfill.backfill(lake, filter_landed_between(raw, since=cutoff))
