"""Data quality reports for the datasets in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.entities import ENCOUNTERS, ENTITIES, OBSERVATIONS, PATIENTS, Entity
from wardlake.plans.inputs import (
    load_dataset,
    raw_rows,
    raw_tables,
    silver_rows,
    silver_tables,
)
from wardlake.plans.warehousing import build_models
from wardlake.plans.workspaces import loaded_warehouse
from wardlake.quality import gate, integrity, profiling, rejects, suites
from wardlake.quality.stored_rules import run_stored_rules
from wardlake.session import map_concurrently
from wardlake.sources.lake import Lake


def _union_entity_reports(
    spark: SparkSession, report: Callable[[Entity], DataFrame]
) -> DataFrame:
    reports = map_concurrently(
        spark,
        ENTITIES,
        lambda entity: report(entity).select(lit(entity.name).alias("entity"), "*"),
    )
    return reduce(DataFrame.union, reports)


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the warehouse's silver tables and report every expectation, passed or failed.

    The suites check ids, required columns, the patient count, admit/discharge time order and value ranges.
    ``gate_passed`` is the same on every row; the ``validate`` command fails when it is false.
    """
    with loaded_warehouse(spark, data_dir) as warehouse:
        return suites.validate_silver(warehouse)


def failing_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver records that fail validation so that the care sites can correct them.

    Returns one row per record and violated expectation, even if the expectation passes overall within its tolerance.
    """
    return _union_entity_reports(
        spark,
        lambda entity: suites.failing_rows(
            silver_rows(spark, data_dir, entity), entity
        ),
    )


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views and both marts, then run their declared tests.

    Returns one row per test. ``failures`` counts null rows for a not-null test and duplicated values for a
    uniqueness test. The ``models`` command fails if there are any.
    """
    with loaded_warehouse(spark, data_dir) as warehouse:
        build_models(spark, warehouse)
        return suites.check_models(warehouse)


def stored_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suites stored in ``quality_rules`` on the bronze rows, before cleaning drops any.

    Data stewards can add rules as rows without a release. Returns one row per rule, with the rule and suite results.
    A rule that cannot be applied, such as one on an unknown column, fails instead of being silently skipped.
    """
    return run_stored_rules(
        load_dataset(spark, data_dir, "quality_rules"), raw_tables(spark, data_dir)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw sources.

    Gives an initial view of a feed's quality. Values are profiled exactly as delivered. For each column, reports the
    null, blank, padded and distinct counts, the maximum length and the most common value.
    """
    return _union_entity_reports(
        spark,
        lambda entity: profiling.column_profile(
            raw_rows(spark, data_dir, entity), entity
        ),
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per delivered file to show where schema inference would be inconsistent.

    Returns one row per file and column, with the narrowest type that fits all its values. A single 'ERR' turns a
    numeric column into a string column, which is why the jobs use explicit schemas.
    """
    return _union_entity_reports(
        spark,
        lambda entity: profiling.infer_column_types(
            raw_rows(spark, data_dir, entity), entity
        ),
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable dates, times, numbers and flags that cleaning sets to null, grouped by pattern.

    Cleaning never fails on malformed values, so a format change at a site would otherwise go unnoticed. For each
    pattern, reports its occurrences, the affected files, an example and when it was last seen.
    """
    return _union_entity_reports(
        spark,
        lambda entity: profiling.unreadable_values(
            raw_rows(spark, data_dir, entity), entity
        ),
    )


def repair_id_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed ids to their canonical format.

    Ids are matched exactly, so 'p123' and 'P000123' count as two patients until one is mapped to the other. Returns
    one row per id column and malformed value; ``proper_id`` is null if the id cannot be safely normalized.
    """
    return profiling.malformed_ids(raw_tables(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landed CSV files whose header does not match their entity's schema.

    A renamed column does not fail ingestion; it is loaded as nulls. Each file is listed with its missing columns,
    its extra columns, and whether the remaining columns are reordered.
    """
    return profiling.header_drift(load_dataset(spark, data_dir, "landing_files"))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine every bronze row that cleaning drops, and list each with its lineage and rejection reason.

    A row is rejected if its id or patient id is missing, or if it duplicates or conflicts with the retained row.
    Every raw row ends up in either silver or quarantine, never both.
    """
    lake = lake or Lake.scratch(spark)

    def write_rejected_rows(entity: Entity) -> None:
        raw_df = raw_rows(spark, data_dir, entity)
        rejects.quarantine(lake, entity).replace(rejects.rejected_rows(raw_df, entity))

    map_concurrently(spark, ENTITIES, write_rejected_rows)
    return _union_entity_reports(spark, partial(rejects.quarantine_index, lake))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids whose duplicate rows have conflicting values.

    Rows are compared after trimming and casting, so a resend or a different timestamp format is not a conflict. For
    each id, reports the row count, the number of distinct versions and the columns that differ.
    """
    raw_dfs = raw_tables(spark, data_dir)
    return _union_entity_reports(
        spark, lambda entity: rejects.conflicting_duplicates(raw_dfs[entity], entity)
    )


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids for which deduplication did not keep the latest delivered version.

    For each id, reports the latest delivery time and the columns that are outdated in silver. A large result means
    that the entity should be maintained with ``merge-deliveries``.
    """
    raw_dfs = raw_tables(spark, data_dir)
    return _union_entity_reports(
        spark, lambda entity: rejects.lost_corrections(raw_dfs[entity], entity)
    )


def gate_observation_deliveries(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate each delivered observation file separately and publish only those that pass.

    Device faults are clustered, so a table-level check would dilute them. A file passes if at least one row remains
    after cleaning and at most 1% of its values are implausible. Returns the validation result for each file.
    """
    return gate.gate_deliveries(
        lake or Lake.scratch(spark), raw_rows(spark, data_dir, OBSERVATIONS)
    )


def abnormal_flag_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations whose delivered flag disagrees with the abnormal-value rule.

    The marts count the flag as delivered, so a wrong or missing flag skews them. The rule treats a reading as
    abnormal if and only if it is a heart rate above 120.
    """
    return integrity.abnormal_flag_disagreements(
        silver_rows(spark, data_dir, OBSERVATIONS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient and encounter foreign keys in silver that have no parent row.

    The patient marts silently drop orphan rows. Returns one row per relation and missing id, with the count and
    time range of the referencing rows.
    """
    return integrity.orphan_references(*silver_tables(spark, data_dir, *ENTITIES))


def stay_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters with invalid admit or discharge times.

    Returns one row per encounter and problem: 'reversed', 'before_birth', or 'overlap' with an earlier stay of the
    same patient. ``hours_off`` gives the discrepancy, which helps distinguish typos from imprecise transfer times.
    """
    return integrity.stay_time_violations(
        *silver_tables(spark, data_dir, PATIENTS, ENCOUNTERS)
    )


def observation_encounter_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations that are inconsistent with their encounter.

    A reading may be in the wrong chart if its patient differs from the encounter's or it was taken outside the stay.
    Readings with an unknown encounter are reported by ``orphan_references`` instead.
    """
    return integrity.observation_encounter_mismatches(
        *silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS)
    )


def validate_patient_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every received JSON document against the Patient resource structure.

    Returns one row per document and problem. A document that is not a JSON object or not a Patient reports only that
    problem; all others are checked for an id, both names, gender, birth date and city.
    """
    return integrity.resource_problems(
        load_dataset(spark, data_dir, "patient_documents")
    )
