"""Run log in ``audit/job_runs``, which records the start and outcome of each task in a run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from wardlake.entities import to_ddl
from wardlake.operators.ranking import first_per_key
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.lake import Lake

_SCHEMA = {**SCHEMAS["job_runs"], "run_name": "string", "attempt": "int"}


def run_logged(
    lake: Lake, run_name: str, attempt: int, job_name: str, task: Callable[[], int]
) -> None:
    """Run a task that returns its output row count. The start is logged first, so a killed task shows as RUNNING."""
    folder = lake.folder(_run_folder(run_name))
    run_id = str(uuid.uuid4())
    entry = {
        "run_id": run_id,
        "run_name": run_name,
        "attempt": attempt,
        "job_name": job_name,
        "started_at": _utc_now_iso(),
    }

    def log_status(status: str, **fields: object) -> None:
        folder.publish(
            f"{run_id}-{status}.json", json.dumps({**entry, "status": status, **fields})
        )

    log_status("RUNNING", records_processed=0)
    try:
        rows_written = task()
    except Exception as error:
        log_status(
            "FAILED",
            completed_at=_utc_now_iso(),
            records_processed=0,
            error_message=f"{type(error).__name__}: {error}",
        )
        raise
    log_status("SUCCESS", completed_at=_utc_now_iso(), records_processed=rows_written)


def has_started(lake: Lake, run_name: str) -> bool:
    """Return whether any task has been logged for the run."""
    return lake.folder(_run_folder(run_name)).exists()


def read_run_log(lake: Lake, run_name: str | None = None) -> DataFrame:
    """Return the latest log entry per task attempt for the given run, or for all runs by default."""
    path = lake.path("audit/job_runs" if run_name is None else _run_folder(run_name))
    entries = lake.spark.read.schema(to_ddl(_SCHEMA)).json(
        path, recursiveFileLookup=True
    )
    return first_per_key(entries, ["run_id"], [asc_nulls_last("completed_at")])


def _run_folder(run_name: str) -> str:
    return f"audit/job_runs/run-{quote(run_name, safe='')}"


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
