"""Segments of patients by how much care they use, by k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from wardlake.functions.columns import coalesce_zero
from wardlake.session import run_concurrently
from wardlake.sources.scratch import checkpoint

COUNT_COLUMNS = ("total_encounters", "total_observations", "abnormal_observation_count")

_MAX_ITERATIONS = 10_000


def patient_segments(
    summary: DataFrame,
    segments: int = 5,
    seed: int = 0,
    starts: int = 4,
    partitions: int = 8,
) -> DataFrame:
    """Cluster the rows of ``patient_summary`` on the standardized logarithms of their three counts.

    Many patients share the same counts, so the clustering runs on the distinct points, weighted. The best of
    several starts is kept, and segments are numbered from the lightest use of care to the heaviest. The result
    depends on the seed and the number of ``partitions``, but not on the cluster or the layout of the input.
    """
    logarithms = [log1p(name) for name in COUNT_COLUMNS]
    # Rounding hides the last bits, which depend on the order in which tasks finish.
    patients = checkpoint(
        summary.select("patient_id", *COUNT_COLUMNS),
        means=array(*(F.round(avg(value), 10) for value in logarithms)),
        spreads=array(*(F.round(stddev_pop(value), 10) for value in logarithms)),
    )
    if not any(patients.metrics["spreads"]):
        return patients.rows.withColumn("segment", lit(0))

    scales = zip(logarithms, patients.metrics["means"], patients.metrics["spreads"])
    standardized = (
        coalesce_zero(try_divide(value - mean, lit(spread)))
        for value, mean, spread in scales
    )
    features = array_to_vector(array(*standardized))
    # The seeded starts are drawn by position, so the points are laid out in a way that only they determine.
    points = (
        patients.rows.groupBy(*COUNT_COLUMNS)
        .count()
        .repartition(partitions, *COUNT_COLUMNS)
    )
    points = checkpoint(points.sortWithinPartitions(*COUNT_COLUMNS)).rows.withColumn(
        "features", features
    )

    seeds = range(seed * starts, (seed + 1) * starts)
    attempts = [
        KMeans(k=segments, weightCol="count", maxIter=_MAX_ITERATIONS, seed=each)
        for each in seeds
    ]
    # Distinct points drawn at random always give as many centres as asked for; the default start may give fewer.
    attempts[0].setInitMode("random")
    models = run_concurrently(
        summary.sparkSession, [partial(attempt.fit, points) for attempt in attempts]
    )
    best = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    if best.summary.numIter == _MAX_ITERATIONS:
        raise RuntimeError("the segments did not converge")

    centres = best.clusterCenters()
    by_use = sorted(range(len(centres)), key=lambda cluster: centres[cluster].sum())
    segment = array_position(lit(by_use), col("prediction")).cast("int") - 1
    clustered = best.transform(patients.rows.withColumn("features", features))
    return clustered.select("patient_id", *COUNT_COLUMNS, segment.alias("segment"))
