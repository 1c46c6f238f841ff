"""Patient utilization and provider workload analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
    xxhash64,
)

from wardlake.functions.clinical import stay_hours
from wardlake.functions.columns import coalesce_zero
from wardlake.functions.times import truncate_to_month
from wardlake.operators.ranking import first_per_key, top_n_per_key


def _with_admit_month(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("month_start", truncate_to_month("admit_time"))


def utilization_cube(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters, distinct patients and mean length of stay by month, type and unit, with all subtotals.

    ``total_level`` is the grouping id, a bitmask of the rolled-up dimensions: 4 for month, 2 for type and 1 for unit.
    """
    dimensions = ["month_start", "encounter_type", "hospital_unit"]
    return (
        _with_admit_month(encounters)
        .withColumn("hours", stay_hours())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            count("*").alias("encounters"),
            count_distinct("patient_id").alias("patients"),
            avg("hours").alias("avg_length_of_stay_hours"),
        )
        .select(
            "total_level",
            *dimensions,
            "encounters",
            "patients",
            "avg_length_of_stay_hours",
        )
    )


def provider_monthly_trend(encounters: DataFrame) -> DataFrame:
    """Compute monthly encounter, patient and new patient counts and trends per provider, including inactive months."""
    # Both windows operate on monthly aggregates rather than individual encounters.
    first_month = F.min("month_start").over(
        Window.partitionBy("provider_id", "patient_id")
    )
    window = Window.partitionBy("provider_id").orderBy("month_start")
    count_exprs = {
        "encounters": F.sum("count"),
        "patients": count("*"),
        "new_patients": count_if("is_new"),
    }
    active_months = (
        _with_admit_month(encounters.dropna(subset=["provider_id", "admit_time"]))
        .groupBy("provider_id", "patient_id", "month_start")
        .count()
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy("provider_id", "month_start")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    idle_months = coalesce_zero(
        months_between(lead("month_start").over(window), "month_start").cast("int") - 1
    )
    return (
        active_months.withColumn("idle_months", idle_months)
        .withColumn("months_later", explode(sequence(lit(0), "idle_months")))
        .select(
            "provider_id",
            add_months("month_start", "months_later").alias("month_start"),
            *(
                when(col("months_later") == 0, col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ),
        )
        .withColumn(
            "encounter_change", col("encounters") - lag("encounters").over(window)
        )
        .withColumn("encounters_to_date", F.sum("encounters").over(window))
    )


def top_providers_per_unit(encounters: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` providers by encounter count for each unit and month, with their share of encounters."""
    group_keys = ["hospital_unit", "month_start"]
    provider_counts = (
        _with_admit_month(
            encounters.dropna(subset=["provider_id", "hospital_unit", "admit_time"])
        )
        .groupBy(*group_keys, "provider_id")
        .agg(count("*").alias("encounters"))
    )
    totals = provider_counts.groupBy(*group_keys).agg(
        F.sum("encounters").alias("total")
    )
    return (
        top_n_per_key(
            provider_counts, group_keys, [desc("encounters"), "provider_id"], top_n
        )
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "provider_id",
            "encounters",
            (col("encounters") / col("total")).alias("share"),
        )
    )


def primary_provider(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return each patient's most visited provider and that provider's visit share, breaking ties by latest visit."""
    counts = (
        encounters.where("provider_id IS NOT NULL")
        .groupBy("patient_id", "provider_id")
        .agg(count("*").alias("visits"), F.max("admit_time").alias("last_seen"))
    )
    totals = counts.groupBy("patient_id").agg(
        F.sum("visits").alias("total"), count("*").alias("providers")
    )
    primary = first_per_key(
        counts,
        ["patient_id"],
        [desc("visits"), desc_nulls_last("last_seen"), "provider_id"],
    )
    return patients.join(
        totals.join(primary, "patient_id"), "patient_id", "left"
    ).select(
        "patient_id",
        coalesce_zero("total").alias("encounters"),
        coalesce_zero("providers").alias("providers_seen"),
        "provider_id",
        coalesce_zero("visits").alias("provider_encounters"),
        (col("visits") / col("total")).alias("continuity"),
    )


def cohort_return_rates(encounters: DataFrame) -> DataFrame:
    """Compute monthly return rates for patient cohorts defined by month of first admission."""
    # The collected set of distinct months stays small regardless of how many encounters a patient has.
    active_months = (
        encounters.where("admit_time IS NOT NULL")
        .groupBy("patient_id")
        .agg(collect_set(truncate_to_month("admit_time")).alias("months"))
    )
    return (
        active_months.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("active_patients"))
        .withColumn(
            "cohort_size",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .select("cohort_month", "months_later", "cohort_size", "active_patients")
        .withColumn("return_rate", col("active_patients") / col("cohort_size"))
    )


def chart_review_sample(
    encounters: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a random sample of encounters stratified by provider, with sampling weights.

    Rows are ranked by a seeded hash of the encounter id, so the sample is independent of row order and task retries.
    """
    eligible = encounters.where("provider_id IS NOT NULL").select(
        "encounter_id", "provider_id", "patient_id"
    )
    totals = eligible.groupBy("provider_id").agg(
        count("*").alias("provider_encounters")
    )
    sample_hash = xxhash64(lit(seed).cast("bigint"), "encounter_id")
    return (
        top_n_per_key(
            eligible, ["provider_id"], [sample_hash, "encounter_id"], sample_size
        )
        .join(totals, "provider_id")
        .select(*eligible.columns, "provider_encounters")
        .withColumn(
            "weight",
            col("provider_encounters") / least("provider_encounters", lit(sample_size)),
        )
    )
