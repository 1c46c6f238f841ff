"""Quality gate that validates each delivered file separately, so one faulty device cannot corrupt a whole table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from wardlake.entities import LINEAGE_SCHEMA, OBSERVATIONS
from wardlake.functions.clinical import is_plausible
from wardlake.functions.partitions import by_delivery_month
from wardlake.operators.joins import salted_join
from wardlake.plans.silver import clean
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import checkpoint
from wardlake.sources.table import Table


def published_observations(lake: Lake) -> Table:
    """Return the table of cleaned rows from files that passed the quality gate."""
    schema = {**OBSERVATIONS.schema, "source_file": "string"}
    return lake.table(
        "silver/published_observations",
        schema,
        ["source_file"],
        by_delivery_month("source_file"),
    )


def held_deliveries(lake: Lake) -> Table:
    """Return the quarantine table of all raw rows from files that failed the quality gate."""
    schema = {**OBSERVATIONS.text_schema, **LINEAGE_SCHEMA}
    return lake.table(
        "quarantine/deliveries/observations",
        schema,
        ["source_file"],
        by_delivery_month("source_file"),
    )


def gate_deliveries(
    lake: Lake, raw_df: DataFrame, max_out_of_range_percent: int = 1
) -> DataFrame:
    """Validate each observation file, publish those that pass, quarantine the rest, and return per-file results.

    A file passes if it has a clean row and at most ``max_out_of_range_percent`` of its values are implausible.
    Reprocessing a file replaces its rows in both tables; rows from other files are unchanged.
    """
    clean_df = checkpoint(clean(raw_df, OBSERVATIONS, within=["source_file"])).rows
    is_within_threshold = (
        col("out_of_range") * 100 <= col("values_checked") * max_out_of_range_percent
    )
    results_df = checkpoint(
        clean_df.select("source_file", "observation_id", "observation_value")
        .unionByName(raw_df.select("source_file"), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count_if(isnull("observation_id")).alias("delivered_rows"),
            count("observation_id").alias("clean_rows"),
            count("observation_value").alias("values_checked"),
            count_if(~is_plausible()).alias("out_of_range"),
        )
        .withColumn("accepted", (col("clean_rows") > 0) & is_within_threshold)
    ).rows

    # Few files fail, so their names can usually be broadcast, which avoids shuffling the observations again.
    failed_files = checkpoint(results_df.where("NOT accepted").select("source_file"))
    accepted_df = salted_join(
        clean_df,
        failed_files,
        ["source_file"],
        "left_anti",
        spread_by=["observation_id"],
    )
    quarantined_df = salted_join(
        raw_df,
        failed_files,
        ["source_file"],
        "left_semi",
        spread_by=OBSERVATIONS.columns,
    )
    writes = (published_observations(lake), accepted_df), (
        held_deliveries(lake),
        quarantined_df,
    )
    run_concurrently(
        lake.spark,
        [
            partial(table.create().upsert, df, dropping=results_df)
            for table, df in writes
        ],
    )
    return results_df
