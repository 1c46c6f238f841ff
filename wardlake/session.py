"""Spark session creation, library settings and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")

MIN_SPLIT_ROWS = "spark.wardlake.minSplitRows"
MAX_BROADCAST_ROWS = "spark.wardlake.maxBroadcastRows"
CSV_LINE_BREAKS = "spark.wardlake.csvLineBreaks"
TASK_BYTES = "spark.wardlake.taskBytes"

# Approximate ratio of shuffle size to compressed file size.
_SHUFFLE_EXPANSION_FACTOR = 4
_TASK_BYTES_RATIOS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    # A partition below this size is coalesced into a neighbor, even one already at the target size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1 / 16,
}

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Deliveries are small files, and the default open cost would pack them into very few tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Loops and micro-batches repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "wardlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, storage credentials and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which determines the fraction of rows at which a key counts as hot."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_split_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a key across multiple tasks."""
    return int(spark.conf.get(MIN_SPLIT_ROWS, "1000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold, in rows, for a join side whose row count is known."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "100000"))


def csv_line_breaks(spark: SparkSession) -> bool:
    """Return whether CSV extracts may contain multiline quoted fields, which prevents Spark from splitting files."""
    return spark.conf.get(CSV_LINE_BREAKS, "true").lower() == "true"


def sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session based on ``spark`` whose partition count scales with the input size to avoid sort spills.

    An explicit ``repartition`` would run before map-side aggregation and send all rows of a hot key to one task.
    The configuration of ``spark`` is left unchanged, since other jobs may be using that session.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = parse_bytes(spark.conf.get(TASK_BYTES, "16m"))
    num_partitions = math.ceil(input_bytes * _SHUFFLE_EXPANSION_FACTOR / task_bytes)
    if num_partitions <= 1:
        return spark
    settings = {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
    }
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        if key in settings:
            settings[key] = str(max(num_partitions, int(settings[key])))
    for key, ratio in _TASK_BYTES_RATIOS.items():
        settings[key] = str(
            min(math.ceil(task_bytes * ratio), parse_bytes(spark.conf.get(key)))
        )
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, wait for all of them and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[S], job: Callable[[S], T]
) -> list[T]:
    """Apply ``job`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, [partial(job, item) for item in items])
