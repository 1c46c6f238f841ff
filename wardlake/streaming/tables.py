"""Streams that incrementally update the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, struct, when

from wardlake.entities import ENCOUNTERS, OBSERVATIONS, Entity
from wardlake.functions.columns import nulls_last
from wardlake.functions.partitions import by_id_range, by_month
from wardlake.functions.times import descending_time_key
from wardlake.plans.gold import GoldTable
from wardlake.plans.ingest import DEFAULT_SOURCE, ingest
from wardlake.plans.silver import merge_into_silver, parse_rows_with_ids
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table
from wardlake.streaming.running import run_available_now, foreach_batch


def land_files(lake: Lake, files: DataFrame, source_name: str = DEFAULT_SOURCE) -> None:
    """Ingest and register each incoming file exactly once."""
    run_available_now(
        lake.create(),
        land_files=foreach_batch(files, partial(ingest, lake, source_name=source_name)),
    )


def observation_records_table(lake: Lake) -> Table:
    """Return the append-only table of distinct observation records, including corrections."""
    return lake.table(
        "silver/observation_records",
        OBSERVATIONS.schema,
        partition=by_month("effective_time"),
    )


def append_observations(lake: Lake, raw: DataFrame) -> None:
    """Clean and append incoming observations, dropping duplicates however late they arrive."""
    records = parse_rows_with_ids(raw.select(*OBSERVATIONS.columns), OBSERVATIONS)
    run_available_now(
        lake,
        observation_records=foreach_batch(
            records, observation_records_table(lake).create().append_unseen
        ),
    )


def current_encounters_table(lake: Lake) -> Table:
    """Return the table of each encounter's latest state, with its latest and earliest landing times."""
    schema = {
        **ENCOUNTERS.schema,
        "landed_at": "timestamp_ntz",
        "first_landed_at": "timestamp_ntz",
    }
    return lake.table(
        "silver/current_encounters",
        schema,
        ["encounter_id"],
        by_id_range("encounter_id"),
    )


def upsert_encounters(lake: Lake, raw: DataFrame) -> None:
    """Upsert the latest row per encounter by ``landed_at``, regardless of processing order."""
    table = current_encounters_table(lake).create()
    state_cols = [*ENCOUNTERS.attributes, "landed_at"]

    def build_sort_key(prefix: str) -> Column:
        return nulls_last(
            [
                descending_time_key(f"{prefix}landed_at"),
                *(prefix + name for name in ENCOUNTERS.attributes),
            ]
        )

    incoming_sort_key = build_sort_key("")
    existing_sort_key = build_sort_key("previous.")
    agg_exprs = min_by(struct(*state_cols), incoming_sort_key).alias("state"), F.min(
        "landed_at"
    ).alias("first_landed_at")
    should_update = incoming_sort_key < existing_sort_key
    update_exprs = {
        name: when(should_update, col(name)).otherwise(col(f"previous.{name}"))
        for name in state_cols
    }
    update_exprs["first_landed_at"] = least(
        "first_landed_at", "previous.first_landed_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.merge(
            batch_df.groupBy("encounter_id").agg(*agg_exprs).select("*", "state.*"),
            update_exprs,
        )

    run_available_now(
        lake,
        current_encounters=foreach_batch(
            parse_rows_with_ids(raw.drop("source_file"), ENCOUNTERS), process_batch
        ),
    )


def update_silver_and_gold(
    lake: Lake, gold: GoldTable, raw_streams: Mapping[Entity, DataFrame]
) -> None:
    """Merge incoming raw rows into silver and refresh the affected gold rows."""
    tagged_streams = (
        raw_streams[entity].select(lit(entity.name).alias("entity"), *entity.columns)
        for entity in gold.inputs
    )
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )

    def process_batch(batch_df: DataFrame) -> None:
        gold.refresh(
            lake,
            lambda entity: merge_into_silver(
                lake, entity, batch_df.where(col("entity") == entity.name)
            ),
        )

    # If a refresh is interrupted, the gold table is recomputed when Spark replays the batch.
    run_available_now(
        lake, **{gold.name: foreach_batch(combined_stream, process_batch)}
    )
    gold.table(lake).create()
