"""Research release of the silver tables: pseudonymize ids, shift dates, drop names and suppress rare demographics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    floor,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    substring,
    unhex,
    when,
    year,
)

from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS, Entity
from wardlake.functions.columns import coalesce_zero
from wardlake.functions.times import add_hours
from wardlake.operators.joins import salted_join
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import snapshot
from wardlake.sources.table import Table

_DEMOGRAPHICS_SCHEMA = {"gender": "string", "birth_decade": "int", "city": "string"}


def release_table(lake: Lake, entity: Entity) -> Table:
    """Return the release table for an entity, with each ``_id`` column renamed to ``_key``."""
    schema = (
        {"patient_id": "string", **_DEMOGRAPHICS_SCHEMA}
        if entity is PATIENTS
        else entity.schema
    )
    return lake.table(
        f"release/{entity.name}",
        {_key_name(name): dtype for name, dtype in schema.items()},
    )


def publish(
    lake: Lake,
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    secret: str,
    min_group_size: int = 5,
) -> None:
    """Overwrite the release tables, excluding rows that reference unknown patients.

    Pseudonyms and each patient's date shift (1 to 365 days back) are derived by hashing the id with ``secret``, so
    releases can be linked only if they share a secret. When fewer than ``min_group_size`` patients have the same
    demographics, the city is suppressed. If the group is still too small, all demographics are suppressed.
    """

    def hash_column(purpose: str, name: str) -> Column:
        return sha2(concat(lit(f"{secret}:{purpose}:"), name), 256)

    decade = (floor(year("birth_date") / 10) * 10).cast("int").alias("birth_decade")
    demographics = snapshot(
        patients.select("patient_id", struct("gender", decade, "city").alias("group"))
    )
    patient_ids = demographics.derive(demographics.rows.select("patient_id"))
    shift_days = (
        1
        + conv(substring(hash_column("shift", "patient_id"), 1, 8), 16, 10).cast("long")
        % 365
    )

    def write_entity(entity: Entity) -> None:
        if entity is PATIENTS:
            city_suppressed = _suppress_small_groups(
                demographics.rows, min_group_size, "city"
            )
            df = _suppress_small_groups(
                city_suppressed, min_group_size, *_DEMOGRAPHICS_SCHEMA
            ).select("patient_id", "group.*")
        else:
            source = encounters if entity is ENCOUNTERS else observations
            df = salted_join(
                source, patient_ids, ["patient_id"], "left_semi", spread_by=[entity.key]
            )
        pseudonyms = {
            _key_name(name): hash_column("id", name)
            for name in entity.columns
            if name.endswith("_id")
        }
        shifted_timestamps = {
            name: add_hours(name, -24 * shift_days)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        release_table(lake, entity).replace(
            df.withColumns({**pseudonyms, **shifted_timestamps})
        )

    map_concurrently(lake.spark, (PATIENTS, ENCOUNTERS, OBSERVATIONS), write_entity)


def encounter_overview(lake: Lake) -> DataFrame:
    """Return each released encounter with patient demographics, observation count and latest observation time.

    Pseudonyms make up most of a row and do not compress in a shuffle, so they are shuffled as binary, at half the size.
    They are also shuffled only once: the shuffle for the patient join co-locates each encounter with its observations.
    """
    encounter_keys = ["encounter_key", "patient_key"]
    tables = (
        release_table(lake, entity).read()
        for entity in (PATIENTS, ENCOUNTERS, OBSERVATIONS)
    )
    patients, encounters, observations = (_recode_keys(df, unhex) for df in tables)
    last_observed = F.max("effective_time").alias("last_observed")
    observation_stats = (
        observations.dropna(subset=encounter_keys)
        .groupBy(*encounter_keys)
        .agg(count("*").alias("count"), last_observed)
    )
    combined = encounters.withColumn("is_stay", lit(True)).unionByName(
        observation_stats, allowMissingColumns=True
    )
    aggregations = {name: F.max(name) for name in ("count", "last_observed")}
    joined = salted_join(
        combined,
        patients,
        ["patient_key"],
        spread_by=["encounter_key"],
        per_group=aggregations,
    )
    enriched_encounters = _recode_keys(
        joined.where("is_stay"), lambda key: lower(F.hex(key))
    )
    return enriched_encounters.select(
        *encounters.columns,
        *_DEMOGRAPHICS_SCHEMA,
        coalesce_zero("count").alias("observations"),
        "last_observed",
    )


def _recode_keys(df: DataFrame, recode: Callable[[str], Column]) -> DataFrame:
    return df.withColumns(
        {name: recode(name) for name in df.columns if name.endswith("_key")}
    )


def _key_name(column: str) -> str:
    return column.replace("_id", "_key")


def _suppress_small_groups(
    demographics: DataFrame, min_group_size: int, *fields: str
) -> DataFrame:
    """Null out ``fields`` in the ``group`` struct for groups with fewer than ``min_group_size`` patients."""
    small_groups = snapshot(
        demographics.groupBy("group").count().where(col("count") < min_group_size)
    ).rows
    meets_min_size = isnull("count")
    masked_fields = (
        when(meets_min_size | (name not in fields), col(f"group.{name}")).alias(name)
        for name in _DEMOGRAPHICS_SCHEMA
    )
    flagged = salted_join(
        demographics, small_groups, ["group"], "left", spread_by=["patient_id"]
    )
    return flagged.select("patient_id", struct(*masked_fields).alias("group"))
