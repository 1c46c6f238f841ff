"""Monitor source feeds for missed deliveries, volume anomalies, late-arriving data and distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    regexp_extract,
    size,
    sort_array,
    when,
)

from wardlake.entities import OBSERVATIONS
from wardlake.functions.columns import sum_where
from wardlake.functions.times import truncate_to_date, hours_between, truncate_to_month
from wardlake.operators.ordered import sort_within_keys, running_sum, total
from wardlake.operators.quantiles import cumulative_distribution, nearest_rank
from wardlake.operators.ranking import first_per_key
from wardlake.plans.silver import parse

_FEED_DAY_KEYS = ("source_name", "entity", "delivery_day")


def ingested_csv_files(log: DataFrame) -> DataFrame:
    """Filter the ingestion log to successfully ingested CSV files."""
    return log.where("status = 'INGESTED' AND endswith(file_name, '.csv')")


def _with_feed_day(entries: DataFrame) -> DataFrame:
    """Add ``entity`` (the file name prefix) and ``delivery_day``. A feed is identified by its source and entity."""
    entity = regexp_extract("file_name", "^[^_.]*", 0)
    return entries.withColumns(
        {"entity": entity, "delivery_day": truncate_to_date("landed_at")}
    )


def _feed_day_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by delivery day. Expects one row per feed and day."""
    return Window.partitionBy("source_name", "entity").orderBy("delivery_day")


def delivery_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of consecutive days on which a feed delivered no new file, up to the last day in the log."""
    files = (
        ingested_csv_files(log)
        .groupBy("source_name", "file_name")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    last_day = log.select(truncate_to_date(F.max("landed_at"))).scalar()
    return (
        _with_feed_day(files)
        .select(*_FEED_DAY_KEYS)
        .distinct()
        .withColumn("next_day", lead("delivery_day").over(_feed_day_window()))
        .withColumn("last_missing_day", coalesce(date_sub("next_day", 1), last_day))
        .where("last_missing_day > delivery_day")
        .select(
            "source_name",
            "entity",
            date_add("delivery_day", 1).alias("first_missing_day"),
            "last_missing_day",
            datediff("last_missing_day", "delivery_day").alias("missing_days"),
            isnull("next_day").alias("ongoing"),
        )
    )


def delivery_volume_anomalies(
    log: DataFrame, lookback: int = 7, factor: int = 3
) -> DataFrame:
    """Compare each feed's daily row count with the median of its previous ``lookback`` delivery days."""
    entries_with_counts = ingested_csv_files(log).where("row_count IS NOT NULL")
    first_entries = first_per_key(
        entries_with_counts, ["source_name", "file_name"], ["landed_at", "id"]
    )
    delivered = col("delivered_rows")
    baseline = col("baseline_rows")
    history = collect_list(delivered).over(
        _feed_day_window().rowsBetween(-lookback, -1)
    )
    volume_status = (
        when(baseline.isNull(), "no_baseline")
        .when(delivered > factor * baseline, "spike")
        .when(factor * delivered < baseline, "drop")
        .otherwise("normal")
    )
    return (
        _with_feed_day(first_entries)
        .groupBy(*_FEED_DAY_KEYS)
        .agg(F.sum("row_count").alias("delivered_rows"))
        .withColumn(
            "baseline_rows",
            when(size(history) == lookback, sort_array(history)[lookback // 2]),
        )
        .withColumn("verdict", volume_status)
    )


def arrival_lateness(raw_observations: DataFrame, late_hours: int = 48) -> DataFrame:
    """Summarize observation latency, from measurement to first arrival, per landing day."""
    parsed = parse(raw_observations.where("observation_id != ''"), OBSERVATIONS).where(
        "effective_time IS NOT NULL"
    )
    first_arrivals = first_per_key(
        parsed, ["observation_id"], ["landed_at", "effective_time"]
    )
    arrivals = first_arrivals.withColumn("landing_day", truncate_to_date("landed_at"))
    delay = col("value")
    return (
        cumulative_distribution(
            arrivals, ["landing_day"], hours_between("effective_time", "landed_at")
        )
        .groupBy("landing_day")
        .agg(
            F.sum("frequency").alias("arrivals"),
            sum_where(delay > late_hours, "frequency").alias("late_arrivals"),
            sum_where(delay < 0, "frequency").alias("future_dated"),
            nearest_rank(50).alias("median_delay_hours"),
            nearest_rank(95).alias("p95_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def vital_distribution_drift(observations: DataFrame) -> DataFrame:
    """Compute the month-over-month Kolmogorov-Smirnov distance for each vital sign's readings."""
    group_keys = ["observation_code", "unit", "month_start"]
    histogram = (
        observations.dropna(
            subset=["observation_code", "unit", "observation_value", "effective_time"]
        )
        .groupBy(
            "observation_code",
            "unit",
            "observation_value",
            truncate_to_month("effective_time").alias("month"),
        )
        .count()
    )
    # Each month's counts are used twice: as its own distribution and as the next month's baseline.
    is_current = col("month") == col("month_start")
    paired_counts = (
        histogram.withColumn(
            "month_start", explode(array("month", add_months("month", 1)))
        )
        .groupBy(*group_keys, "observation_value")
        .agg(
            sum_where(is_current, "count").alias("own"),
            sum_where(~is_current, "count").alias("before"),
        )
    )
    cumulative = sort_within_keys(
        paired_counts, group_keys, ["observation_value"]
    ).scan(
        own_through=running_sum("own"),
        before_through=running_sum("before"),
        readings=total("own"),
        previous_readings=total("before"),
    )
    cdf_diff = col("own_through") / col("readings") - col("before_through") / col(
        "previous_readings"
    )
    return (
        cumulative.rows.where("readings > 0 AND previous_readings > 0")
        .groupBy(*group_keys, "readings", "previous_readings")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )
