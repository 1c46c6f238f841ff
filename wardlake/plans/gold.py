"""Gold tables in the lake, with full rebuilds and incremental refreshes from silver changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    try_divide,
)

from wardlake.entities import ENCOUNTERS, ENTITIES, PATIENTS, Entity, Schema
from wardlake.functions.clinical import ENCOUNTER_TYPES
from wardlake.functions.partitions import by_id_range
from wardlake.functions.times import time_literal
from wardlake.plans import marts
from wardlake.plans.silver import (
    merge_into_silver,
    absorb_bronze,
    filter_landed_between,
)
from wardlake.plans.tallies import (
    PATIENT_READINGS,
    PATIENT_VISITS,
    PROVIDER_WORKLOAD,
    IncrementalAggregate,
)
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import snapshot
from wardlake.sources.table import Change, CommitMetadata, Table


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table with one row per ``key``.

    ``build`` computes the table from the silver rows of ``inputs``. ``assemble`` computes the same result from the
    incremental aggregates in ``tallies``; it takes the silver rows of any unaggregated inputs, then the aggregates.
    """

    name: str
    key: str
    schema: Schema
    inputs: Sequence[Entity]
    build: Callable[..., DataFrame]
    tallies: Sequence[IncrementalAggregate]
    assemble: Callable[..., DataFrame]

    def table(self, lake: Lake) -> Table:
        return lake.table(
            f"gold/{self.name}", self.schema, [self.key], by_id_range(self.key)
        )

    def rebuild(self, lake: Lake) -> int:
        """Rebuild the table in full from silver and return its row count."""
        lake = lake.sized_for(*(lake.silver(entity).path for entity in self.inputs))
        silver_versions = self._stamps(lake)
        return self.table(lake).replace(
            self.build(*(lake.silver(entity).read() for entity in self.inputs)),
            silver_versions,
        )

    def refresh(self, lake: Lake, update_silver: Callable[[Entity], Change]) -> None:
        """Update each silver table and its aggregates, then rewrite the gold rows for the affected keys.

        An updated row affects both its new and its previous key. Each table commits its source silver versions
        together with its data, and is recomputed in full if it has missed a change. An interrupted or repeated
        refresh therefore neither loses nor double-counts rows.
        """

        def update_silver_and_aggregates(entity: Entity) -> Change:
            change = update_silver(entity)
            for aggregate in self.tallies:
                if aggregate.entity is entity:
                    aggregate.follow(lake, change)
            return change

        changes = map_concurrently(
            lake.spark, self.inputs, update_silver_and_aggregates
        )
        table = self.table(lake)
        silver_versions = self._stamps(lake)
        applied_versions = [table.note().get(entity.name) for entity in self.inputs]
        pending = [
            (version, change)
            for version, change in zip(applied_versions, changes)
            if version != change.after
        ]
        aggregated_entities = [aggregate.entity for aggregate in self.tallies]
        sources = [
            lake.silver(entity)
            for entity in self.inputs
            if entity not in aggregated_entities
        ]
        sources += [aggregate.table(lake) for aggregate in self.tallies]
        if any(
            version != change.before or change.rows is None
            for version, change in pending
        ):
            table.replace(
                self.assemble(*(source.read() for source in sources)), silver_versions
            )
        elif pending:
            new_and_old_keys = explode(
                array_compact(array(self.key, f"previous.{self.key}"))
            ).alias(self.key)
            keys = reduce(
                DataFrame.union,
                (change.rows.select(new_and_old_keys) for _, change in pending),
            )
            affected_keys = snapshot(
                keys.distinct(), ranges=collect_set(table.partition())
            )
            # All sources share this table's partitioning, so only the affected partitions need to be read.
            pruned_sources = (
                source.read(affected_keys.metrics["ranges"]) for source in sources
            )
            affected_rows = (
                df.join(affected_keys.rows, self.key, "left_semi")
                for df in pruned_sources
            )
            table.upsert(
                self.assemble(*affected_rows),
                dropping=affected_keys.rows,
                note=silver_versions,
            )

    def apply_landed(
        self,
        lake: Lake,
        raw_by_entity: Mapping[Entity, DataFrame],
        before: datetime | None = None,
    ) -> None:
        """Refresh silver and this table with the raw rows added since the last call."""
        self.refresh(
            lake,
            lambda entity: _merge_landed_rows(
                lake,
                entity,
                filter_landed_between(raw_by_entity[entity], before=before),
            ),
        )

    def apply_bronze(self, lake: Lake) -> None:
        """Refresh silver and this table with the bronze records ingested since the last call."""
        self.refresh(lake, partial(absorb_bronze, lake))

    def _stamps(self, lake: Lake) -> CommitMetadata:
        return {entity.name: lake.silver(entity).head().stamp for entity in self.inputs}


def _merge_landed_rows(lake: Lake, entity: Entity, raw: DataFrame) -> Change:
    """Merge rows after the stored watermark. If the row count up to it has changed, safely reprocess all rows."""
    metadata = lake.silver(entity).note()
    is_old = col("landed_at") <= time_literal(
        datetime.fromisoformat(metadata.get("landed_through", "0001-01-01"))
    )
    old_count, total_count, max_landed_at = raw.agg(
        count_if(is_old), count("*"), F.max("landed_at")
    ).first()
    watermark = (
        {"landed_through": max_landed_at.isoformat(), "landed_rows": total_count}
        if max_landed_at
        else None
    )
    return merge_into_silver(
        lake,
        entity,
        raw.where(~is_old) if old_count == metadata.get("landed_rows") else raw,
        watermark,
    )


def _assemble_patient_rows(
    patients: DataFrame, visits: DataFrame, readings: DataFrame
) -> DataFrame:
    readings_with_avg = readings.withColumn(
        "avg_observation_value", try_divide("value_sum", "value_count")
    )
    return marts.with_totals(patients, visits, readings_with_avg)


def _assemble_provider_rows(workload: DataFrame) -> DataFrame:
    avg_stay_hours = try_divide(col("stay_seconds").cast("double") / 3600, "stay_count")
    return workload.where("total_encounters > 0").withColumn(
        "avg_length_of_stay_hours", avg_stay_hours
    )


PATIENT_360 = GoldTable(
    "patient_360",
    "patient_id",
    {
        **PATIENTS.schema,
        "total_encounters": "bigint",
        "total_observations": "bigint",
        "avg_observation_value": "double",
    },
    ENTITIES,
    marts.patient_360,
    [PATIENT_VISITS, PATIENT_READINGS],
    _assemble_patient_rows,
)

PATIENT_SUMMARY = GoldTable(
    "patient_summary",
    "patient_id",
    {
        **PATIENTS.schema,
        "total_encounters": "bigint",
        "first_admit_time": "timestamp_ntz",
        "last_admit_time": "timestamp_ntz",
        "total_observations": "bigint",
        "avg_observation_value": "double",
        "abnormal_observation_count": "bigint",
    },
    ENTITIES,
    marts.patient_summary,
    [PATIENT_VISITS, PATIENT_READINGS],
    _assemble_patient_rows,
)

PROVIDER_UTILIZATION = GoldTable(
    "provider_utilization",
    "provider_id",
    {
        "provider_id": "string",
        "total_encounters": "bigint",
        "total_patients_served": "bigint",
        **{
            f"{encounter_type}_encounters": "bigint"
            for encounter_type in ENCOUNTER_TYPES
        },
        "avg_length_of_stay_hours": "double",
    },
    [ENCOUNTERS],
    marts.provider_utilization,
    [PROVIDER_WORKLOAD],
    _assemble_provider_rows,
)

GOLD_TABLES = (PATIENT_360, PATIENT_SUMMARY, PROVIDER_UTILIZATION)
