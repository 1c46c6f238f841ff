"""Helpers for running the streaming jobs.

Duplicates and corrections arrive weeks late and must still be handled, so no watermark could safely evict state.
The jobs therefore keep their state in lake tables rather than in executors' state stores, and every micro-batch
is idempotent: a batch that Spark replays after a restart has no further effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.sources.lake import Lake
from wardlake.sources.scratch import short_lived_snapshots


def foreach_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on every micro-batch."""
    return foreach_batch_with_id(stream, lambda batch_df, _: batch_fn(batch_df))


def foreach_batch_with_id(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``foreach_batch``, but also pass the batch ID, which is stable across replays.

    Snapshots created during a batch are cleaned up when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_snapshots(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(lake: Lake, **writers: DataStreamWriter) -> None:
    """Run the named streams from their checkpoints in this lake until all available data is processed."""
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            checkpoint_path = lake.path(f"checkpoints/{name}")
            queries.append(
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
