"""Streaming jobs that process all available files of an input dataset and then stop.

Pass the same ``lake`` again to resume with the files added since the last run. The default is a scratch lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import ENCOUNTERS, ENTITIES, OBSERVATIONS, Entity
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.ingest import bronze_objects
from wardlake.sources.datasets import stream_dataset
from wardlake.sources.lake import Lake
from wardlake.streaming import alerts, hourly, sessions, tables


def _read_raw_stream(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return stream_dataset(spark, data_dir, f"raw_{entity.name}")


def stream_land_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest and register incoming files, and return the resulting bronze objects.

    Each file is registered once across runs. The result has one row per name, with its deliveries and the metadata
    of the latest one. An older file that arrives late never overwrites a newer one.
    """
    lake = lake or Lake.scratch(spark)
    tables.land_files(lake, stream_dataset(spark, data_dir, "landing_files"))
    return bronze_objects(lake)


def stream_clean_observations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean observations as they arrive and append each distinct record once.

    The table is append-only. Duplicates are dropped however late they arrive, while a correction is a new record,
    so an ID can appear more than once.
    """
    lake = lake or Lake.scratch(spark)
    tables.append_observations(lake, _read_raw_stream(spark, data_dir, OBSERVATIONS))
    return tables.observation_records_table(lake).read()


def stream_upsert_encounters(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert each encounter's latest state as admissions, discharges and corrections arrive.

    Unlike cleaning, this keeps the row with the latest landing time, as a live bed board requires. Each encounter
    also records its earliest landing time.
    """
    lake = lake or Lake.scratch(spark)
    tables.upsert_encounters(lake, _read_raw_stream(spark, data_dir, ENCOUNTERS))
    return tables.current_encounters_table(lake).read()


def stream_patient_360(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update silver and the gold patient table from all three source streams.

    After every batch the gold table matches a full rebuild from all data received. Rows that arrive before their
    patient are counted once the patient exists, and a reassigned row no longer counts for its previous patient.
    """
    lake = lake or Lake.scratch(spark)
    streams = {entity: _read_raw_stream(spark, data_dir, entity) for entity in ENTITIES}
    tables.update_silver_and_gold(lake, PATIENT_360, streams)
    return PATIENT_360.table(lake).read()


def stream_hourly_vitals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain hourly counts and value ranges per vital sign, and quarantine late rows.

    A reading counts if it lands within a week after it was taken; later and future-dated ones go to quarantine. Rows
    are not deduplicated, so resent readings are counted again.
    """
    lake = lake or Lake.scratch(spark)
    hourly.aggregate_hourly_vitals(
        lake, _read_raw_stream(spark, data_dir, OBSERVATIONS)
    )
    return hourly.hourly_vitals_table(lake).read().drop("value_count", "value_sum")


def stream_monitoring_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize each patient's incoming readings with a 30-minute inactivity gap.

    Sessions show when a patient was actively monitored. Duplicates are counted once, and a late reading can extend
    an existing session or merge two.
    """
    lake = lake or Lake.scratch(spark)
    sessions.update_monitoring_sessions(
        lake, _read_raw_stream(spark, data_dir, OBSERVATIONS)
    )
    return sessions.monitoring_sessions_table(lake).read()


def stream_abnormal_alerts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Alert providers to abnormal readings in the first day of a stay.

    A flagged reading alerts the provider of any delivered version of its encounter, if it was taken within 24 hours
    of that version's admission. Either stream may be ahead, and no alert is raised twice.
    """
    lake = lake or Lake.scratch(spark)
    encounters = _read_raw_stream(spark, data_dir, ENCOUNTERS)
    alerts.append_abnormal_alerts(
        lake, encounters, _read_raw_stream(spark, data_dir, OBSERVATIONS)
    )
    return alerts.abnormal_alerts_table(lake).read()
