"""Silver observations partitioned by effective date, with backfill of late-arriving and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from wardlake.entities import OBSERVATIONS, to_ddl
from wardlake.functions.partitions import by_id_range
from wardlake.functions.times import truncate_to_date
from wardlake.operators.joins import null_safe_anti_join
from wardlake.plans.silver import clean, precedence
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import checkpoint, snapshot

_FOLDER = "silver/observations_by_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_by_day(lake: Lake) -> DataFrame:
    """Read the observations with their ``effective_date``. Filtering on that column enables partition pruning."""
    return lake.spark.read.schema(
        to_ddl({**OBSERVATIONS.schema, "effective_date": "date"})
    ).parquet(lake.path(_FOLDER))


def store_by_day(lake: Lake, raw: DataFrame) -> None:
    """Clean the raw rows and overwrite the whole table with them."""
    _write_day_partitions(lake, _clean_with_effective_date(raw), "static")


def backfill(lake: Lake, raw: DataFrame) -> DataFrame:
    """Upsert raw rows, rewriting only the affected date partitions, and return row counts for those partitions.

    A correction can move a reading to another date, which affects both partitions. An interrupted backfill can be
    completed by rerunning it.
    """
    existing = read_by_day(lake)
    partition = coalesce(col("effective_date").cast("string"), lit(_NULL_PARTITION))
    # The number of distinct dates is bounded, and filtering on them as literals enables partition pruning.
    changes = snapshot(
        _compute_row_changes(existing, _clean_with_effective_date(raw)),
        days=collect_set(partition),
    )
    affected = existing.where(partition.isin(changes.metrics["days"]))
    emptied_partitions = collect_list(when(col("rows_after") == 0, partition))
    report = checkpoint(_day_counts(affected, changes.rows), emptied=emptied_partitions)

    unchanged = null_safe_anti_join(
        affected, changes.rows.where("NOT added"), ["observation_id", "effective_date"]
    )
    _write_day_partitions(
        lake,
        unchanged.unionByName(changes.rows.where("added").drop("added")),
        "dynamic",
    )
    # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
    for day in report.metrics["emptied"]:
        empty_df = changes.rows.select(*OBSERVATIONS.columns).where("false")
        empty_df.write.mode("overwrite").parquet(
            lake.path(f"{_FOLDER}/effective_date={day}")
        )
    return report.rows


def _clean_with_effective_date(raw: DataFrame) -> DataFrame:
    return clean(raw, OBSERVATIONS).withColumn(
        "effective_date", truncate_to_date("effective_time")
    )


def _compute_row_changes(existing: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the incoming rows to insert, flagged as ``added``, and the existing rows they supersede.

    Both sides are already deduplicated, so each has at most one row per id. A tie keeps the existing row and
    produces no change.
    """
    id_range = by_id_range("observation_id")()
    incoming = snapshot(cleaned, ranges=collect_set(id_range))
    # Shuffle only the id ranges present in the incoming rows.
    matched = existing.where(id_range.isin(incoming.metrics["ranges"])).join(
        incoming.rows, "observation_id", "left_semi"
    )
    precedence_window = Window.partitionBy("observation_id").orderBy(
        *precedence(OBSERVATIONS), "added"
    )
    return (
        matched.withColumn("added", lit(False))
        .unionByName(incoming.rows.withColumn("added", lit(True)))
        .withColumn("wins", row_number().over(precedence_window) == 1)
        .where("wins = added")
        .drop("wins")
    )


def _day_counts(existing: DataFrame, changes: DataFrame) -> DataFrame:
    num_before = count_if(isnull("added"))
    num_added = count_if("added")
    num_removed = count_if(~col("added"))
    return (
        existing.unionByName(changes, allowMissingColumns=True)
        .groupBy("effective_date")
        .agg(
            num_before.alias("rows_before"),
            (num_before + num_added - num_removed).alias("rows_after"),
            num_added.alias("rows_added"),
            num_removed.alias("rows_removed"),
        )
    )


def _write_day_partitions(lake: Lake, df: DataFrame, overwrite_mode: str) -> None:
    """Write date partitions, rebalancing so that small ones get one file and large ones are split across tasks."""
    writer = (
        df.hint("rebalance", "effective_date")
        .write.partitionBy("effective_date")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(lake.path(_FOLDER))
