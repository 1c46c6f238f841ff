"""Clinical and operational analytics queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import (
    census,
    estimates,
    exposure,
    flow,
    networks,
    series,
    stays,
    utilization,
    vitals,
)
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.plans.inputs import raw_rows, silver_rows, silver_tables
from wardlake.sources.lake import Lake


def standardize_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all temperature readings to degrees Celsius, rounded to one decimal place.

    Some sites report Fahrenheit, which would distort averages. Returns one row per temperature reading; ``celsius``
    is null for units other than C or F (case-insensitive).
    """
    return vitals.standardize_temperatures(silver_rows(spark, data_dir, OBSERVATIONS))


def encounter_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four vital signs to one row per encounter.

    Returns total and abnormal reading counts, mean heart and respiratory rates, minimum oxygen saturation and
    maximum temperature in Celsius. Implausible values are counted but excluded from the other aggregates.
    """
    return vitals.encounter_vitals(
        *silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS)
    )


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most recent readings for each patient and vital sign.

    Provides the current value and trend for a ward overview. Returns one row per patient and vital sign; timestamp
    ties are broken by the highest observation id.
    """
    return vitals.latest_vitals(silver_rows(spark, data_dir, OBSERVATIONS))


def vitals_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's rolling 24-hour baseline for each reading.

    Normal values vary between patients. Returns each plausible reading with the count and mean of the preceding
    readings with the same code and unit. Readings with the same timestamp are excluded from the baseline.
    """
    return series.vitals_rolling_baseline(silver_rows(spark, data_dir, OBSERVATIONS))


def sustained_high_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of sustained high heart rate.

    A single high reading is often noise. An episode is three or more consecutive readings above 120, each within six
    hours of the previous one. Returns the start time, end time and peak value of each episode.
    """
    return series.sustained_high_heart_rate(silver_rows(spark, data_dir, OBSERVATIONS))


def early_warning_scores(
    spark: SparkSession, data_dir: str, alert_score: int = 5
) -> DataFrame:
    """Compute early warning scores from four vital signs to detect patient deterioration.

    Each vital sign scores up to three points based on its deviation from normal. Returns the peak and latest total per
    monitored encounter, and the first time the total reached ``alert_score`` or a single sign scored three points.
    """
    return series.early_warning_scores(
        silver_rows(spark, data_dir, OBSERVATIONS), alert_score
    )


def attribute_unlinked_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match observations without a known encounter to a stay by patient and time.

    Candidates are the patient's completed stays that contain the observation time. An observation is matched only
    if it has exactly one candidate, since an ambiguous match could assign it to the wrong chart.
    """
    return vitals.attribute_unlinked_observations(
        *silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS)
    )


def hourly_heart_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each encounter's heart rate to hourly intervals.

    Charts and models need evenly spaced values. Readings are averaged per hour. Gaps between observed hours are
    forward-filled for up to four hours, tracked by ``hours_stale``; the remaining hours of a gap have no rows.
    """
    return series.hourly_heart_rate_series(silver_rows(spark, data_dir, OBSERVATIONS))


def abnormal_rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal reading rate by vital sign, gender and age.

    Age at the time of the reading is bucketed by decade. The denominator is the readings with a non-null flag.
    Readings of unknown patients are excluded.
    """
    return vitals.abnormal_rate_by_demographics(
        *silver_tables(spark, data_dir, PATIENTS, OBSERVATIONS)
    )


def length_of_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles by encounter type and unit.

    A few very long stays skew the mean, so bed planning needs the median and the tail. Only completed stays are
    included, and percentiles are interpolated.
    """
    return stays.length_of_stay_percentiles(silver_rows(spark, data_dir, ENCOUNTERS))


def estimate_missing_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discharge time of each open stay.

    The estimate is the admission time plus the median length of completed stays of the same type and unit, rounded up
    to whole hours. ``peer_count`` is the number of stays used; the estimate is null if there are none.
    """
    return stays.estimate_missing_discharges(silver_rows(spark, data_dir, ENCOUNTERS))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inpatient stays followed by a readmission within 30 days.

    This is the standard indicator of premature discharge. Returns each completed inpatient stay with the patient's
    first inpatient admission after discharge, if it occurs within 720 hours.
    """
    return stays.readmissions(silver_rows(spark, data_dir, ENCOUNTERS))


def index_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify inpatient stays as index admissions or readmissions.

    A readmission rate must not also count readmissions as new cases. An admission up to 30 days after an index stay's
    discharge is attributed to that stay; the first admission after that window becomes the next index stay.
    """
    return stays.index_admissions(silver_rows(spark, data_dir, ENCOUNTERS))


def case_mix_adjusted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's length of stay and readmissions with the values expected for their case mix.

    Unadjusted means penalize providers who treat older or sicker patients. Expected values are the means of completed
    stays with the same type, unit and age decade. A ratio above 1 means the observed value is higher than expected.
    """
    return stays.case_mix_adjusted_outcomes(
        *silver_tables(spark, data_dir, PATIENTS, ENCOUNTERS)
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent encounters into episodes of care.

    A transfer creates two encounters for one illness. A patient's completed stays belong to the same episode until
    there is a gap of more than six hours. Returns each episode's start, end, encounter count and provider count.
    """
    return stays.care_episodes(silver_rows(spark, data_dir, ENCOUNTERS))


def frequent_emergency_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with three or more emergency visits within 30 days.

    These patients are candidates for care outside the emergency room. Returns each patient's peak visit count in any
    30-day window, the start of the earliest window with that count, and their total visits.
    """
    return stays.frequent_emergency_patients(silver_rows(spark, data_dir, ENCOUNTERS))


def unit_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's daily admissions, discharges and occupancy.

    Staffing and bed planning need both the midnight census and the daily peak. Returns one row per day from a unit's
    first admission to its last discharge. Open stays are excluded.
    """
    return census.unit_daily_census(silver_rows(spark, data_dir, ENCOUNTERS))


def utilization_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters, patients and mean length of stay by month, type and unit, with all subtotals.

    Distinct patient counts are not additive, so every subtotal is computed here. ``total_level`` distinguishes a
    rolled-up dimension from one that is null in the data.
    """
    return utilization.utilization_cube(silver_rows(spark, data_dir, ENCOUNTERS))


def provider_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's monthly workload.

    Returns one row per month from a provider's first admission to their last, including inactive months, with the new
    patient count and the month-over-month change and running total of encounters.
    """
    return utilization.provider_monthly_trend(silver_rows(spark, data_dir, ENCOUNTERS))


def top_providers_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by encounter count for each unit and month.

    Their share of the unit's encounters shows where care depends on a few providers. Ties are broken by the lowest id.
    """
    return utilization.top_providers_per_unit(silver_rows(spark, data_dir, ENCOUNTERS))


def primary_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each patient to their most frequently visited provider.

    Returns one row per silver patient. ``continuity`` is that provider's share of the patient's encounters; a low
    value indicates fragmented care.
    """
    return utilization.primary_provider(
        *silver_tables(spark, data_dir, PATIENTS, ENCOUNTERS)
    )


def cohort_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly return rates for each cohort of new patients.

    Cohorts are defined by month of first admission. Returns one row per cohort and month with at least one admission,
    with the share of the cohort admitted in that month.
    """
    return utilization.cohort_return_rates(silver_rows(spark, data_dir, ENCOUNTERS))


def chart_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of five encounters per provider for manual review.

    Sampling is uniform within each provider and deterministic for a given seed. Multiply findings by ``weight`` to
    estimate totals for all encounters.
    """
    return utilization.chart_review_sample(
        silver_rows(spark, data_dir, ENCOUNTERS), seed=seed
    )


def patient_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's events into a single ordered timeline.

    Returns one row per timestamped admission, observation and discharge, with its sequence number and the seconds
    since the previous event. On timestamp ties, admissions sort first and discharges last.
    """
    return flow.patient_timelines(
        *silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS)
    )


def unit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patient transitions between units.

    A transition is two consecutive encounters of a patient. For each pair of units, returns the transition count, its
    share of all transitions from the source unit, and the mean hours between discharge and the next admission.
    """
    return flow.unit_transitions(silver_rows(spark, data_dir, ENCOUNTERS))


def frequent_care_paths(
    spark: SparkSession, data_dir: str, max_length: int = 4
) -> DataFrame:
    """Mine frequent sequences of units from patient encounters.

    A patient matches a path if it is a subsequence of their encounters' units, with gaps allowed. Returns paths of
    two to ``max_length`` units with a minimum support of 1% of patients.
    """
    return flow.frequent_care_paths(
        silver_rows(spark, data_dir, ENCOUNTERS), max_length=max_length
    )


def exposure_tracing(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Trace direct and indirect exposure to patients with a fever.

    Infection control uses this to decide whom to test. Exposure propagates only forward in time, via overlapping stays
    with the same provider and unit. Returns the minimum hop count and earliest exposure time per patient reached.
    """
    return exposure.exposure_tracing(
        *silver_tables(spark, data_dir, ENCOUNTERS, OBSERVATIONS), max_hops=max_hops
    )


def provider_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by centrality in the handoff network.

    A handoff is a patient moving from one provider to another. A score above 1 indicates a provider that patients tend
    to reach, directly or through other central providers.
    """
    return networks.provider_handoff_rank(silver_rows(spark, data_dir, ENCOUNTERS))


def provider_communities(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Detect provider communities in the handoff network.

    Providers in a community hand off patients mostly to one another. Returns each provider's community, its size and
    how many of their handoffs are internal to it. A provider without handoffs forms a singleton community.
    """
    return networks.provider_communities(
        silver_rows(spark, data_dir, ENCOUNTERS), seed=seed
    )


def approx_rolling_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per unit over a trailing 30-day window.

    Returns one row per unit and day with an admission. The encounter count is exact, and the patient count is
    typically accurate to within 1%.
    """
    return estimates.rolling_active_patients(silver_rows(spark, data_dir, ENCOUNTERS))


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vital sign's median and central 95% range.

    These empirical reference ranges are computed per code and unit, in a single pass with bounded memory.
    """
    return estimates.vital_quantiles(silver_rows(spark, data_dir, OBSERVATIONS))


def approx_patients_served(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store a distinct-patient sketch per provider and month, and estimate all totals from the stored sketches.

    Unlike distinct counts, sketches are mergeable, so totals do not require rescanning encounters. A null provider or
    month marks a rollup over that dimension. Estimates are typically accurate to within 1%.
    """
    sketch_table = estimates.provider_month_sketches(lake or Lake.scratch(spark))
    sketch_table.replace(
        estimates.sketch_provider_months(silver_rows(spark, data_dir, ENCOUNTERS))
    )
    return estimates.patients_served(sketch_table.read())


def heavy_hitter_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient ids that account for a disproportionate share of the raw observation feed.

    These ids represent placeholders or stuck monitors rather than real patients, and skew per-patient metrics. Returns
    ids with at least 0.1% of the rows.
    """
    return estimates.heavy_hitter_patients(raw_rows(spark, data_dir, OBSERVATIONS))
