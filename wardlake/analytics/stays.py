"""Hospital stay analytics: length of stay, readmissions and episodes of care."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from wardlake.functions.clinical import (
    READMISSION_HOURS,
    is_completed_stay,
    is_inpatient,
    stay_hours,
)
from wardlake.functions.columns import is_true, coalesce_zero
from wardlake.functions.times import (
    age_decade,
    hours_between,
    add_hours,
    seconds_between,
)
from wardlake.operators.graph import find_reachable_nodes
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import (
    sort_within_keys,
    last_non_null,
    preceding_max,
    running_sum,
)
from wardlake.operators.quantiles import (
    cumulative_distribution,
    nearest_rank,
    percentile,
)
from wardlake.operators.sweep import asof_join_forward, sliding_window_sums
from wardlake.sources.scratch import Materialized, checkpoint

STAY_COLUMNS = ("encounter_id", "patient_id", "admit_time", "discharge_time")
ADMISSION_ORDER = ("admit_time", "encounter_id")


def length_of_stay_percentiles(encounters: DataFrame) -> DataFrame:
    """Compute exact length-of-stay percentiles for completed stays, by encounter type and unit."""
    group_keys = ["encounter_type", "hospital_unit"]
    return (
        cumulative_distribution(
            encounters.where(is_completed_stay()), group_keys, stay_hours()
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("stays"),
            (F.sum(col("value") * col("frequency")) / F.sum("frequency")).alias(
                "mean_hours"
            ),
            *(
                percentile(percent).alias(f"p{percent}_hours")
                for percent in (50, 90, 99)
            ),
            F.max("value").alias("max_hours"),
        )
    )


def estimate_missing_discharges(encounters: DataFrame) -> DataFrame:
    """Estimate each open stay's discharge time from the median length of stay for its type and unit, in whole hours."""
    # Use a struct as the join key so that type and unit are compared null-safely.
    stays = checkpoint(
        encounters.select(
            *STAY_COLUMNS, struct("encounter_type", "hospital_unit").alias("kind")
        )
    ).rows
    rounded_hours = ceil(seconds_between("admit_time", "discharge_time") / 3600).cast(
        "bigint"
    )
    medians = (
        cumulative_distribution(
            stays.where(is_completed_stay()), ["kind"], rounded_hours
        )
        .groupBy("kind")
        .agg(F.sum("frequency").alias("peers"), nearest_rank(50).alias("typical_hours"))
    )
    open_stays = stays.where("admit_time IS NOT NULL AND discharge_time IS NULL")
    return salted_join(
        open_stays, checkpoint(medians), ["kind"], "left", spread_by=["encounter_id"]
    ).select(
        "encounter_id",
        "admit_time",
        coalesce_zero("peers").alias("peer_count"),
        "typical_hours",
        add_hours("admit_time", col("typical_hours")).alias("expected_discharge_time"),
    )


def _next_admissions(stays: Materialized, after: Column) -> DataFrame:
    """As-of join each completed stay (``id``) to the patient's first admission (``found``) after ``instant``."""
    id_cols = "patient_id", col("encounter_id").alias("id")
    probes = stays.rows.where(is_completed_stay()).select(
        *id_cols, after.alias("instant")
    )
    admissions = stays.rows.select(
        *id_cols,
        col("admit_time").alias("instant"),
        struct(*ADMISSION_ORDER).alias("payload"),
    )
    return asof_join_forward(stays.derive(probes), admissions, ["patient_id"])


def readmissions(
    encounters: DataFrame, window_hours: int = READMISSION_HOURS
) -> DataFrame:
    """Return each completed inpatient stay with its next inpatient admission within ``window_hours``, if any."""
    stays = checkpoint(encounters.where(is_inpatient()).select(*STAY_COLUMNS))
    is_readmitted = col("found.admit_time") <= add_hours("instant", window_hours)
    return _next_admissions(stays, after=col("discharge_time")).select(
        col("id").alias("encounter_id"),
        "patient_id",
        col("instant").alias("discharge_time"),
        is_true(is_readmitted).alias("readmitted"),
        when(is_readmitted, col("found.encounter_id")).alias("readmission_id"),
        when(is_readmitted, hours_between("instant", "found.admit_time")).alias(
            "hours_to_readmission"
        ),
    )


def index_admissions(
    encounters: DataFrame, window_hours: int = READMISSION_HOURS
) -> DataFrame:
    """Classify inpatient stays as index stays or readmissions within ``window_hours`` of an index stay's discharge.

    Whether a stay is an index stay depends on all earlier stays, but the index stay that would follow it does not.
    Index stays are therefore the nodes reachable along those successor edges from each patient's first stay.
    """
    stays = checkpoint(
        encounters.where(is_inpatient() & is_completed_stay()).select(*STAY_COLUMNS)
    )
    edges = _next_admissions(stays, after=add_hours("discharge_time", window_hours))
    roots = stays.rows.groupBy("patient_id").agg(
        min_by("encounter_id", struct(*ADMISSION_ORDER)).alias("node")
    )
    index_nodes = find_reachable_nodes(
        edges.selectExpr("id AS node", "found.encounter_id AS successor"), roots
    ).rows

    flagged_stays = stays.derive(
        stays.rows.join(index_nodes, col("encounter_id") == col("node"), "left")
    )
    is_index = isnotnull("node")
    numbered_stays = sort_within_keys(
        flagged_stays, ["patient_id"], ADMISSION_ORDER
    ).scan(
        index_encounter_id=last_non_null("node"),
        index_number=running_sum(is_index.cast("int")),
    )
    return numbered_stays.rows.select(
        "encounter_id",
        "patient_id",
        is_index.alias("is_index"),
        "index_encounter_id",
        col("index_number").cast("int"),
    )


def care_episodes(encounters: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Merge each patient's overlapping and adjacent encounters, such as transfers, into episodes of care."""
    stays = encounters.where(is_completed_stay()).select(*STAY_COLUMNS, "provider_id")
    is_same_episode = is_true(
        col("admit_time") <= add_hours("in_care_until", max_gap_hours)
    )
    episodes = (
        sort_within_keys(stays, ["patient_id"], ADMISSION_ORDER)
        .scan(in_care_until=preceding_max("discharge_time"))
        .scan(
            first_encounter_id=last_non_null(
                when(~is_same_episode, col("encounter_id"))
            )
        )
    )
    return episodes.rows.groupBy("first_encounter_id", "patient_id").agg(
        F.min("admit_time").alias("episode_start"),
        F.max("discharge_time").alias("episode_end"),
        count("*").alias("encounters"),
        count_distinct("provider_id").alias("providers"),
    )


def frequent_emergency_patients(
    encounters: DataFrame, min_visits: int = 3, window_hours: int = 720
) -> DataFrame:
    """Return the peak window for each patient with at least ``min_visits`` emergency visits within ``window_hours``."""
    emergency_encounters = encounters.where(
        "encounter_type = 'emergency' AND admit_time IS NOT NULL"
    )
    visits = emergency_encounters.selectExpr(
        "patient_id", "admit_time AS instant", "encounter_id AS id"
    )
    # A visit is counted in every window that starts less than ``window_hours`` before it.
    windows = sliding_window_sums(
        visits,
        ["patient_id"],
        add_hours("instant", -window_hours),
        col("instant"),
        visits=lit(1),
    )
    return (
        windows.groupBy("patient_id")
        .agg(
            F.max("visits").alias("peak_visits"),
            min_by("instant", struct(-col("visits"), "instant")).alias("peak_start"),
            count("*").alias("total_visits"),
        )
        .where(col("peak_visits") >= min_visits)
    )


def case_mix_adjusted_outcomes(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compare observed and expected stay hours and readmissions per provider, adjusting for type, unit and age."""
    encounters = checkpoint(encounters).rows
    readmitted = (
        readmissions(encounters)
        .where("readmitted")
        .select("encounter_id", "readmitted")
    )
    stays = encounters.where(isnotnull("provider_id") & is_completed_stay())
    birth_dates = checkpoint(patients.select("patient_id", "birth_date"))
    # Use a struct as the join key so that type, unit and age are compared null-safely.
    peer_key = struct(
        "encounter_type", "hospital_unit", age_decade("birth_date", "admit_time")
    ).alias("peers")
    provider_stats = checkpoint(
        salted_join(
            stays, birth_dates, ["patient_id"], "left", spread_by=["encounter_id"]
        )
        .join(readmitted, "encounter_id", "left")
        .groupBy("provider_id", peer_key)
        .agg(
            count("*").alias("stays"),
            F.sum(stay_hours()).alias("hours"),
            count("readmitted").alias("readmissions"),
        )
    )
    outcomes = {"hours": "hours_ratio", "readmissions": "readmission_ratio"}
    mean_exprs = (
        (F.sum(name) / F.sum("stays")).alias(f"mean_{name}") for name in outcomes
    )
    peer_means = provider_stats.rows.groupBy("peers").agg(*mean_exprs)
    agg_exprs = [F.sum("stays").alias("stays")]
    for name, ratio_name in outcomes.items():
        observed = F.sum(name)
        expected = F.sum(col("stays") * col(f"mean_{name}"))
        agg_exprs += [
            observed.alias(f"observed_{name}"),
            expected.alias(f"expected_{name}"),
        ]
        agg_exprs += [try_divide(observed, expected).alias(ratio_name)]
    joined = salted_join(
        provider_stats.rows,
        provider_stats.derive(peer_means),
        ["peers"],
        spread_by=["provider_id"],
    )
    return joined.groupBy("provider_id").agg(*agg_exprs)
