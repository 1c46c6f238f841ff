"""Incremental aggregates over the silver tables, so the cost of a gold refresh scales with the changed rows.

A merge reports each written row together with its previous version. An aggregate adds the new row and retracts the
old one, so a new observation does not require rescanning the patient's history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, least, lit, when

from wardlake.entities import ENCOUNTERS, OBSERVATIONS, Entity
from wardlake.functions.clinical import ENCOUNTER_TYPES
from wardlake.functions.columns import is_true, coalesce_zero
from wardlake.functions.partitions import by_id_range
from wardlake.functions.times import seconds_between
from wardlake.operators.joins import salted_join
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import Materialized
from wardlake.sources.table import Change, Table

# A larger addend can cause precision loss in a floating-point sum, which subtracting it does not undo.
_MAX_SAFE_ADDEND = 1e6


@dataclass(frozen=True)
class IncrementalMetric:
    """One metric column of an incremental aggregate.

    ``total`` and ``withdrawn`` aggregate rows with a ``sign`` column. ``combine`` merges the stored and new totals.
    ``is_lost`` takes both totals and the retracted value, and returns whether the metric must be recomputed.
    """

    data_type: str
    total: Column
    withdrawn: Column
    combine: Callable[[Column, Column], Column]
    is_lost: Callable[[Column, Column, Column], Column]


def sum_metric(value: Column, data_type: str = "bigint") -> IncrementalMetric:
    """Build a sum metric. Boolean true counts as 1."""
    addend = value.cast(data_type)
    sign = col("sign")
    return IncrementalMetric(
        data_type,
        total=coalesce_zero(F.sum(when(sign > 0, addend).when(sign < 0, -addend))).cast(
            data_type
        ),
        withdrawn=F.max(when(sign < 0, F.abs(addend))),
        combine=lambda stored, new: (stored + new).cast(data_type),
        is_lost=lambda _, __, retracted: (retracted > _MAX_SAFE_ADDEND)
        & (data_type == "double"),
    )


def min_max_time_metric(
    name: str, aggregate: Callable[..., Column], combine: Callable[..., Column]
) -> IncrementalMetric:
    """Build a min or max timestamp metric, recomputed only if the stored value is retracted and not superseded."""
    return IncrementalMetric(
        "timestamp_ntz",
        total=aggregate(when(col("sign") > 0, col(name))),
        withdrawn=aggregate(when(col("sign") < 0, col(name))),
        combine=combine,
        is_lost=lambda stored, new, retracted: (retracted == stored)
        & ~combine(stored, new).eqNullSafe(new),
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """Per-key metrics over a silver table, or over a finer-grained aggregate of that table."""

    name: str
    entity: Entity
    keys: Sequence[str]
    figures: Callable[[], Mapping[str, IncrementalMetric]]
    finer: IncrementalAggregate | None = None

    def table(self, lake: Lake) -> Table:
        schema = dict.fromkeys(self.keys, "string") | {
            name: metric.data_type for name, metric in self.figures().items()
        }
        return lake.table(
            f"gold/tallies/{self.name}", schema, self.keys, by_id_range(self.keys[-1])
        )

    def follow(self, lake: Lake, change: Change) -> Change:
        """Apply a silver change. Fully recompute if an earlier change was missed, e.g. after an interrupted run."""
        source = self.finer.table(lake) if self.finer else lake.silver(self.entity)
        table = self.table(lake)
        if self.finer:
            change = self.finer.follow(lake, change)
        applied_version = table.note().get("source")
        metadata = {"source": change.after}
        if applied_version == change.after:
            return Change(None, table.head().stamp)
        if applied_version != change.before or change.rows is None:
            table.replace(
                self._aggregate(source.read().withColumn("sign", lit(1))),
                metadata,
                partitioned=True,
            )
            return Change(None, table.head().stamp)

        added_df = change.rows.drop("previous").withColumn("sign", lit(1))
        retracted_df = change.rows.where("previous IS NOT NULL").select(
            "previous.*", lit(-1)
        )
        updates, is_stale = {}, lit(False)
        for name, metric in self.figures().items():
            stored = col(f"previous.{name}")
            new = col(f"new_{name}")
            is_metric_stale = is_true(
                metric.is_lost(stored, new, col(f"withdrawn_{name}"))
            )
            updates[name], is_stale = (
                when(~is_metric_stale, metric.combine(stored, new)),
                is_stale | is_metric_stale,
            )
        deltas_df = self._aggregate(added_df.union(retracted_df)).withColumns(
            {f"new_{name}": col(name) for name in updates}
        )
        changed = table.compare(deltas_df, updates, lost=count_if(is_stale))
        return table.apply(
            (
                self._recounted(source, changed, is_stale)
                if changed.metrics["lost"]
                else changed
            ),
            metadata,
        )

    def _aggregate(self, signed_df: DataFrame) -> DataFrame:
        metrics = self.figures().items()
        totals = [metric.total.alias(name) for name, metric in metrics]
        retractions = [
            metric.withdrawn.alias(f"withdrawn_{name}") for name, metric in metrics
        ]
        return (
            signed_df.dropna(subset=self.keys)
            .groupBy(*self.keys)
            .agg(*totals, *retractions)
        )

    def _recounted(
        self, source: Table, changed: Materialized, is_stale: Column
    ) -> Materialized:
        """Recompute keys with stale metrics from the source. A null-sign row preserves keys with no rows left."""
        stale = Materialized(
            changed.rows.where(is_stale).select(*self.keys, "previous"),
            changed.metrics["lost"],
            {},
        )
        history_df = salted_join(
            source.read(), stale, self.keys, "left_semi", spread_by=source.keys
        )
        signed_df = history_df.withColumn("sign", lit(1)).unionByName(
            stale.rows.drop("previous"), allowMissingColumns=True
        )
        recomputed_df = self._aggregate(signed_df).join(stale.rows, list(self.keys))
        return changed.derive(
            changed.rows.where(~is_stale).unionByName(
                recomputed_df, allowMissingColumns=True
            )
        )


def _visit_metrics() -> dict[str, IncrementalMetric]:
    return {
        "total_encounters": sum_metric(lit(1)),
        "first_admit_time": min_max_time_metric("admit_time", F.min, least),
        "last_admit_time": min_max_time_metric("admit_time", F.max, greatest),
    }


def _reading_metrics() -> dict[str, IncrementalMetric]:
    return {
        "total_observations": sum_metric(lit(1)),
        "abnormal_observation_count": sum_metric(col("abnormal_flag")),
        "value_count": sum_metric(isnotnull("observation_value")),
        "value_sum": sum_metric(col("observation_value"), "double"),
    }


def _case_metrics() -> dict[str, IncrementalMetric]:
    stay_seconds = seconds_between("admit_time", "discharge_time")
    return {
        "total_encounters": sum_metric(lit(1)),
        **{
            f"{kind}_encounters": sum_metric(col("encounter_type") == kind)
            for kind in ENCOUNTER_TYPES
        },
        "stay_count": sum_metric(stay_seconds.isNotNull()),
        "stay_seconds": sum_metric(stay_seconds, "decimal(28, 6)"),
    }


def _workload_metrics() -> dict[str, IncrementalMetric]:
    sums = {
        name: sum_metric(col(name), metric.data_type)
        for name, metric in _case_metrics().items()
    }
    return {**sums, "total_patients_served": sum_metric(col("total_encounters") > 0)}


PATIENT_VISITS = IncrementalAggregate(
    "patient_visits", ENCOUNTERS, ["patient_id"], _visit_metrics
)
PATIENT_READINGS = IncrementalAggregate(
    "patient_readings", OBSERVATIONS, ["patient_id"], _reading_metrics
)
PROVIDER_CASES = IncrementalAggregate(
    "provider_cases", ENCOUNTERS, ["provider_id", "patient_id"], _case_metrics
)
PROVIDER_WORKLOAD = IncrementalAggregate(
    "provider_workload",
    ENCOUNTERS,
    ["provider_id"],
    _workload_metrics,
    finer=PROVIDER_CASES,
)
