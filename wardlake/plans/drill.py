"""Restart drill that injects a warehouse outage to verify, on real data, that a failed run can be resumed."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from wardlake.entities import PATIENTS
from wardlake.plans.full_run import run_bronze_to_gold
from wardlake.sources.lake import Lake
from wardlake.sources.warehouse import Warehouse


class SimulatedOutage(ConnectionError):
    """Connection failure injected during a restart drill."""


class FailingWarehouse:
    """Warehouse wrapper that simulates a partial load by failing to load any table except patients."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        return self._warehouse.read(name)

    def load(self, name: str, df: DataFrame) -> int:
        if name != PATIENTS.warehouse_table:
            raise SimulatedOutage("the warehouse went away during a restart drill")
        return self._warehouse.load(name, df)

    def create_view(self, name: str, table: str, columns: Sequence[str]) -> None:
        self._warehouse.create_view(name, table, columns)


def run_restart_drill(lake: Lake, warehouse: Warehouse, run_name: str) -> None:
    """Interrupt a bronze-to-gold run partway through its warehouse load, then resume it."""
    with suppress(SimulatedOutage):
        run_bronze_to_gold(lake, FailingWarehouse(warehouse), run_name)
    run_bronze_to_gold(lake, warehouse, run_name)
