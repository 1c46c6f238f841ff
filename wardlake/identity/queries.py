"""Patient identity jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import ENCOUNTERS, ENTITIES, PATIENTS
from wardlake.identity import history, release
from wardlake.identity.linkage import probabilistic_linkage
from wardlake.plans.inputs import raw_rows, silver_rows, silver_tables
from wardlake.plans.marts import patient_summary
from wardlake.sources.lake import Lake


def patient_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store every version of each patient's demographics with its validity period (SCD Type 2).

    Silver has one row per patient, so it loses address and name changes. Here a version starts when an ingested record
    differs from the previous one, and ends when the next version arrives.
    """
    table = history.history_table(lake or Lake.scratch(spark))
    table.replace(history.patient_history(raw_rows(spark, data_dir, PATIENTS)))
    return table.read()


def encounters_with_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter to the patient's demographics as of the admission time.

    Reports by city should use the patient's city at admission, not the current one. Every encounter appears once; the
    demographics are null if it has no admission time or an unknown patient.
    """
    versions = history.patient_history(raw_rows(spark, data_dir, PATIENTS))
    return history.encounters_with_patient_as_of(
        silver_rows(spark, data_dir, ENCOUNTERS), versions
    )


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-field match weights and score likely duplicate patients.

    Unlike rule-based matching, this also finds duplicates with a wrong or missing birth date. Each pair with a match
    probability of at least 0.5 is returned with the comparison level of every field. Exact duplicates across these
    fields are each paired with the one that has the lowest id. Groups of 32 or more records that agree on three of
    given name, family name, birth date and city are returned as membership rows: such a row has no ``patient_id_b``,
    and links its member of ``group_a`` to every member of ``group_b`` that differs on the fourth field.
    """
    pairs, _ = probabilistic_linkage(silver_rows(spark, data_dir, PATIENTS))
    return pairs


def pseudonymized_research_extract(
    spark: SparkSession,
    data_dir: str,
    secret: str = "study-1",
    lake: Lake | None = None,
) -> DataFrame:
    """Publish a pseudonymized research release of the silver tables, and return its encounters with patient data.

    The three released tables remain joinable, and time intervals within each patient's data are preserved. Names are
    removed and rare demographics are suppressed. The default ``secret`` is public, so a real release must set its own.
    """
    lake = lake or Lake.scratch(spark)
    release.publish(lake, *silver_tables(spark, data_dir, *ENTITIES), secret=secret)
    return release.encounter_overview(lake)
