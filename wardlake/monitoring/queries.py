"""Entry points that run the monitoring reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import OBSERVATIONS
from wardlake.monitoring import feeds, jobs, reconciliation
from wardlake.plans.inputs import load_dataset, raw_rows, raw_tables, silver_rows
from wardlake.plans.workspaces import get_or_create_gold_lake


def reconcile_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's logged row count with its row count in bronze.

    Detects files that were truncated, loaded twice or never logged. Returns one row per CSV file found in either the
    log or bronze, using the file's latest successful log entry.
    """
    log = load_dataset(spark, data_dir, "ingestion_log")
    return reconciliation.reconcile_ingestion_log(
        log, raw_tables(spark, data_dir).values()
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and the gold patient table.

    Returns one row per entity. ``balanced`` is true if rows with missing ids, superseded versions and rows for unknown
    patients fully explain the difference between layers. On a lake, false indicates a stale or corrupt table.
    """
    return reconciliation.reconcile_layers(
        raw_tables(spark, data_dir), get_or_create_gold_lake(spark, data_dir)
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a feed delivered no new file, including gaps that are still open.

    A feed is one site's files for one entity, and is expected daily after its first delivery. Returns one row per
    range of consecutive missing days; ``ongoing`` is true if the range extends to the end of the log.
    """
    return feeds.delivery_gaps(load_dataset(spark, data_dir, "ingestion_log"))


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily volume with its own recent deliveries.

    A day is a 'spike' or a 'drop' if its row count differs by more than a factor of three from the median of the feed's
    previous seven delivery days. Each file is counted only on the day it was first logged.
    """
    return feeds.delivery_volume_anomalies(
        load_dataset(spark, data_dir, "ingestion_log")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long observations take to reach bronze.

    Use this to decide how long daily results must accept late data. For each landing day, reports the number of first
    arrivals, how many were over 48 hours late or future-dated, and the exact median, 95th percentile and maximum delay.
    """
    return feeds.arrival_lateness(raw_rows(spark, data_dir, OBSERVATIONS))


def vital_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each vital sign's distribution.

    Drift can reveal a new device or a source change before any range check fails. The distance ranges from 0 (identical
    distributions) to 1 (disjoint), and is reported per vital sign, unit and month if the previous month has readings.
    """
    return feeds.vital_distribution_drift(silver_rows(spark, data_dir, OBSERVATIONS))


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log per job.

    Reports run counts by outcome, record counts and durations for successful runs, the latest status, and the first
    line of the latest error.
    """
    return jobs.job_run_health(load_dataset(spark, data_dir, "job_runs"))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's outages (consecutive failed runs) and the time to recovery.

    In-progress runs neither extend nor end an outage. If no successful run has followed yet, the outage is ongoing and
    its recovery time is null.
    """
    return jobs.job_outages(load_dataset(spark, data_dir, "job_runs"))
