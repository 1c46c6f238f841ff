"""Compaction of lake tables that receive small incremental writes."""

from __future__ import annotations

from wardlake.entities import ENTITIES
from wardlake.plans.gold import GOLD_TABLES
from wardlake.plans.ingest import compact_audit
from wardlake.plans.merges import object_registry
from wardlake.plans.tallies import (
    PROVIDER_CASES,
    PATIENT_READINGS,
    PATIENT_VISITS,
    PROVIDER_WORKLOAD,
)
from wardlake.quality.gate import held_deliveries, published_observations
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table
from wardlake.streaming import alerts, hourly, sessions, tables


def compact_lake(lake: Lake) -> None:
    """Compact the tables written by merge and streaming jobs. No other job may write to the lake while this runs."""
    table_getters = (
        lake.bronze_records,
        lake.malformed_records,
        lake.silver,
        lake.corrections,
    )
    candidates = [
        lake.bronze_files(),
        *(get_table(entity) for get_table in table_getters for entity in ENTITIES),
        *(
            agg.table(lake)
            for agg in (
                PATIENT_VISITS,
                PATIENT_READINGS,
                PROVIDER_CASES,
                PROVIDER_WORKLOAD,
            )
        ),
        *(gold.table(lake) for gold in GOLD_TABLES),
        object_registry(lake),
        published_observations(lake),
        held_deliveries(lake),
        tables.observation_records_table(lake),
        tables.current_encounters_table(lake),
        hourly.hourly_vitals_table(lake),
        sessions.session_readings_table(lake),
        sessions.monitoring_sessions_table(lake),
        *alerts.alert_state_tables(lake),
        alerts.abnormal_alerts_table(lake),
    ]
    map_concurrently(lake.spark, candidates, Table.compact)
    compact_audit(lake)
