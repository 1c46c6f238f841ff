"""The daily job: ingest files from the landing folder, then build and validate the marts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlake.entities import ENTITIES
from wardlake.plans.deliveries import unpack_bronze_files
from wardlake.plans.full_run import run_bronze_to_gold
from wardlake.plans.run_log import run_logged
from wardlake.plans.warehousing import build_models
from wardlake.quality.expectations import require
from wardlake.quality.suites import check_models, validate_silver
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import checkpoint
from wardlake.sources.warehouse import Warehouse


class CheckReports(NamedTuple):
    """Data quality reports for the silver expectations and the model tests."""

    expectations: DataFrame
    model_tests: DataFrame

    def require(self) -> None:
        """Raise a ``QualityError`` unless every check has passed."""
        require(self.expectations, "success")
        require(self.model_tests, "passed")


def run_daily(
    lake: Lake, warehouse: Warehouse, land_files: Callable[[], int]
) -> CheckReports:
    """Ingest new files, rebuild silver, the warehouse, gold and the marts, and run all data quality checks.

    Every task is recorded in the run log. A failed task aborts the job, but a failed check does not stop other checks.
    """

    def ingest() -> int:
        landed_count = land_files()
        unpack_bronze_files(lake, ENTITIES)
        return landed_count

    run_name = uuid.uuid4().hex
    run_logged(lake, run_name, 1, "ingest", ingest)
    run_bronze_to_gold(lake, warehouse, run_name)
    run_logged(
        lake, run_name, 1, "build_models", partial(build_models, lake.spark, warehouse)
    )
    checks = [
        partial(validate_silver, warehouse),
        lambda: checkpoint(check_models(warehouse)).rows,
    ]
    return CheckReports(*run_concurrently(lake.spark, checks))
