"""Job health and outage reports derived from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from wardlake.functions.columns import sum_where
from wardlake.functions.times import hours_between, seconds_between
from wardlake.operators.ordered import sort_within_keys, running_sum

_RUN_ORDER = ("started_at", "run_id")


def job_run_health(runs: DataFrame) -> DataFrame:
    """Summarize each job's run counts, successful run durations and record counts, and latest status and error."""
    succeeded = col("status") == "SUCCESS"
    failed = col("status") == "FAILED"
    sort_key = struct(*_RUN_ORDER)
    duration = seconds_between("started_at", "completed_at").cast("double")
    success_duration = when(succeeded & (duration >= 0), duration)
    return runs.groupBy("job_name").agg(
        count("*").alias("runs"),
        count_if(succeeded).alias("succeeded"),
        count_if(failed).alias("failed"),
        sum_where(succeeded, "records_processed").alias("records_processed"),
        avg(success_duration).alias("avg_seconds"),
        F.max(success_duration).alias("max_seconds"),
        max_by("status", sort_key).alias("last_status"),
        max_by(substring_index("error_message", "\n", 1), when(failed, sort_key)).alias(
            "last_error"
        ),
    )


def job_outages(runs: DataFrame) -> DataFrame:
    """Return one row per outage (consecutive failed runs), with the start time of the next successful run, if any."""
    completed = runs.where("status IN ('SUCCESS', 'FAILED')").select(
        "job_name", *_RUN_ORDER, "status"
    )
    succeeded = col("status") == "SUCCESS"
    with_counts = (
        sort_within_keys(completed, ["job_name"], _RUN_ORDER)
        .scan(successes=running_sum(succeeded.cast("int")))
        .rows
    )
    # Gaps and islands: consecutive failures and the success that ends them share the same count of prior successes.
    return (
        with_counts.groupBy("job_name", col("successes") - succeeded.cast("int"))
        .agg(
            min_by("run_id", struct(*_RUN_ORDER)).alias("first_run_id"),
            F.min("started_at").alias("failed_since"),
            count_if(~succeeded).alias("failed_runs"),
            F.min(when(succeeded, col("started_at"))).alias("recovered_at"),
        )
        .where("failed_runs > 0")
        .select(
            "first_run_id", "job_name", "failed_since", "failed_runs", "recovered_at"
        )
        .withColumn("outage_hours", hours_between("failed_since", "recovered_at"))
    )
