"""Bronze-to-gold pipeline entry point, with support for resuming from a failed task."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from wardlake.entities import ENTITIES
from wardlake.plans.gold import PATIENT_360
from wardlake.plans.run_log import has_started, read_run_log, run_logged
from wardlake.plans.silver import rebuild_silver
from wardlake.plans.warehousing import load_silver
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.warehouse import Warehouse


def run_bronze_to_gold(
    lake: Lake, warehouse: Warehouse, run_name: str | None = None
) -> None:
    """Clean the three sources concurrently, load the warehouse, then rebuild the gold patient table.

    A task failure fails the run and skips the downstream steps. Rerunning with the same ``run_name`` executes only
    the tasks that have not succeeded according to the run log. Without a name, every call starts a new run.
    """
    run_name = run_name or uuid.uuid4().hex
    steps = [
        {
            f"clean_{entity.name}": partial(rebuild_silver, lake, entity)
            for entity in ENTITIES
        },
        {"load_silver_to_warehouse": partial(load_silver, lake, warehouse)},
        {"patient_360": partial(PATIENT_360.rebuild, lake)},
    ]
    last_attempt, succeeded_tasks = _read_run_progress(lake, run_name)
    for tasks in steps:
        pending_tasks = [
            (name, task) for name, task in tasks.items() if name not in succeeded_tasks
        ]
        run_concurrently(
            lake.spark,
            [
                partial(run_logged, lake, run_name, last_attempt + 1, *args)
                for args in pending_tasks
            ],
        )


def _read_run_progress(lake: Lake, run_name: str) -> tuple[int, set[str]]:
    """Return a run's latest attempt number and the names of its successful tasks."""
    if not has_started(lake, run_name):
        return 0, set()
    agg_exprs = F.max("attempt").alias("attempt"), bool_or(
        col("status") == "SUCCESS"
    ).alias("finished")
    tasks = read_run_log(lake, run_name).groupBy("job_name").agg(*agg_exprs).collect()
    return max((task.attempt for task in tasks), default=0), {
        task.job_name for task in tasks if task.finished
    }
