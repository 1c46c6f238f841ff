"""Exact substring deduplication (Lee et al., 2022) using a suffix array built by prefix-free parsing.

Documents are hash-partitioned into *chunks*, and triggers into the same number of *shards*. The texts are shuffled
once and read three times:

1. Parse each chunk and count its triggers on the shards. A trigger that occurs only once cannot close a repeated
   suffix.
2. Shuffle the phrases that end in the remaining triggers to the shards, along with the parse that follows them. Each
   shard sorts its partition of the dictionary and the parse, combines the two orderings and emits the repeated spans.
3. Remove the repeated spans from each chunk.

Hashes only determine partitioning and grouping. Suffixes are always compared by their bytes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from wardlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    chunk_slices,
    run_offsets,
)
from wardlake.llm.frames import (
    Columns,
    select_id_and_text,
    map_cogroups,
    map_groups,
    deduplicate_by_id,
    one_to_a_task,
    hash_partition_id,
    num_partitions_for,
    total_text_bytes,
)
from wardlake.llm.prefix_free import SPAN, Parser, merge_spans
from wardlake.session import shuffle_partitions

_ENTRIES_PER_BATCH = 1 << 12


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_bytes: int = 100,
    whole_characters: bool = False,
    carry: Column | None = None,
    chunk_bytes: int = 8 << 20,
    hot_count: int = 50_000,
) -> DataFrame:
    """Remove repeated passages from each UTF-8 text, returning ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also starts earlier, either in a
    document with a smaller id or in the same document, where the two may overlap. Substrings never cross documents and
    are matched against the original input. ``spans`` holds the merged removed ranges as ``start, end`` byte offsets,
    and ``kept`` holds the remaining bytes. With ``whole_characters``, partially covered characters are preserved so
    that ``kept`` is valid UTF-8.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are dropped, and rows that
    share an id are deduplicated by keeping the maximum text. Empty input produces empty output. Other columns are
    ignored, but ``carry`` is passed through as ``carried`` to avoid a join. ``chunk_bytes`` sets the task size, and the
    suffixes of triggers that occur more than ``hot_count`` times are spread across all tasks to limit skew; neither
    setting affects the result.
    """
    parser = Parser(min_bytes)
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col, *passthrough_cols), "doc_id"
    )
    num_partitions = max(
        shuffle_partitions(docs.sparkSession),
        num_partitions_for(total_text_bytes(texts), chunk_bytes),
    )
    partition_by_chunk, partition_by_shard = (
        partial(one_to_a_task, key=key, parts=num_partitions)
        for key in ("chunk", "shard")
    )
    chunks = partition_by_chunk(
        texts.withColumn("chunk", hash_partition_id(num_partitions, "doc_id"))
    )

    counts_schema = "chunk int, keys array<long>, counts array<long>"
    trigger_counts = map_groups(
        chunks,
        "chunk",
        partial(_count_triggers, parser, num_partitions),
        f"shard int, {counts_schema}",
    )
    repeated_triggers = map_groups(
        partition_by_shard(trigger_counts),
        "shard",
        _find_repeated_triggers,
        counts_schema,
    )
    partition_phrases = partial(_partition_phrases, parser, num_partitions, hot_count)
    phrases = map_cogroups(
        chunks,
        partition_by_chunk(repeated_triggers),
        "chunk",
        partition_phrases,
        "shard int, entries binary, spans binary",
    )
    spans = map_groups(
        partition_by_shard(phrases),
        "shard",
        partial(_find_shard_repeats, parser),
        "doc_id long, start int, end int",
    )

    schema = StructType.fromDDL(
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )
    if passthrough_cols:
        schema.add("carried", texts.schema["carried"].dataType)
    spans_by_chunk = partition_by_chunk(
        spans.withColumn("chunk", hash_partition_id(num_partitions, "doc_id"))
    )
    return map_cogroups(
        chunks,
        spans_by_chunk,
        "chunk",
        partial(_remove_spans, whole_characters),
        schema,
    )


def _group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group records into one row per destination. Return the distinct destinations, sort order and group offsets."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    return destinations[order[offsets[:-1]]], order, offsets


def _count_triggers(parser: Parser, parts: int, chunk: pa.Table) -> Columns:
    key_batches = [parse.key for parse in parser.parse(*flatten_bytes(chunk["text"]))]
    keys, counts = np.unique(
        np.concatenate([np.zeros(0, np.int64), *key_batches]), return_counts=True
    )
    shards, order, offsets = _group_by_destination(keys % parts)
    return {
        "shard": shards,
        "chunk": np.full(len(shards), chunk["chunk"][0].as_py()),
        "keys": to_list_array(keys[order], offsets),
        "counts": to_list_array(counts[order], offsets),
    }


def _find_repeated_triggers(shard: pa.Table) -> Columns:
    """Return each chunk's triggers that occur more than once in the corpus, with their total counts."""
    keys, key_offsets = flatten_lists(shard["keys"])
    codes = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(codes, flatten_lists(shard["counts"])[0]).astype(np.int64)[
        codes
    ]
    repeated_indices = np.flatnonzero(totals > 1)
    chunks, order, offsets = _group_by_destination(
        np.repeat(shard["chunk"].to_numpy(), np.diff(key_offsets))[repeated_indices]
    )
    grouped_indices = repeated_indices[order]
    return {
        "chunk": chunks,
        "keys": to_list_array(keys[grouped_indices], offsets),
        "counts": to_list_array(totals[grouped_indices], offsets),
    }


def _partition_phrases(
    parser: Parser, parts: int, hot_count: int, chunk: pa.Table, triggers: pa.Table
) -> Columns:
    """Partition the chunk's distinct entries by shard. Repeated spans found locally are attached to one shard's row."""
    keys = flatten_lists(triggers["keys"])[0]
    totals = flatten_lists(triggers["counts"])[0]
    if not len(keys):
        return {"shard": [], "entries": [], "spans": []}
    chunk = chunk.select(["doc_id", "text"]).sort_by("doc_id")
    sorted_keys = np.sort(keys)
    data, offsets = flatten_bytes(chunk["text"])
    context_windows = parser.surroundings(data)
    doc_ids = chunk["doc_id"].to_numpy()
    spans = []

    def deduplicate(entries: np.ndarray) -> np.ndarray:
        unique_entries, duplicate_spans = parser.without_copies(entries)
        spans.append(merge_spans(duplicate_spans))
        return unique_entries

    entry_batches = []
    for parse in parser.parse(data, offsets):
        is_repeated = (
            sorted_keys[np.searchsorted(sorted_keys, parse.key) % len(sorted_keys)]
            == parse.key
        )
        entry_batches.append(
            deduplicate(
                parser.entries(
                    parse.where(is_repeated), context_windows, offsets, doc_ids
                )
            )
        )
    entries = deduplicate(np.concatenate(entry_batches))

    is_hot = np.isin(entries["key"], keys[totals > hot_count])
    if is_hot.any():
        hot_batches = np.array_split(
            entries[is_hot], num_partitions_for(int(is_hot.sum()), _ENTRIES_PER_BATCH)
        )
        exploded = deduplicate(
            np.concatenate(
                [deduplicate(parser.scattered(batch)) for batch in hot_batches]
            )
        )
        entries = np.concatenate([entries[~is_hot], exploded])

    shards, order, shard_offsets = _group_by_destination(entries["key"] % parts)
    span_payloads = [b""] * len(shards)
    span_payloads[triggers["chunk"][0].as_py() % len(shards)] = merge_spans(
        np.concatenate(spans)
    ).tobytes()
    # Entries overlap, making this the largest shuffle. Spark's default codec compresses such short snippets poorly.
    compress = zstandard.ZstdCompressor(level=1).compress
    entry_payloads = [
        compress(entries.take(order[start:end]).tobytes())
        for start, end in pairwise(shard_offsets.tolist())
    ]
    return {"shard": shards, "entries": entry_payloads, "spans": span_payloads}


def _find_shard_repeats(parser: Parser, shard: pa.Table) -> Columns:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, shard["entries"].to_pylist()
    )
    entries = np.frombuffer(b"".join(decompressed), parser.entry)
    entries, duplicate_spans = parser.without_copies(
        entries.take(np.lexsort((entries["trigger"], entries["doc_id"])))
    )
    span_batches = [flatten_bytes(shard["spans"])[0].view(SPAN), duplicate_spans]

    _, order, offsets = _group_by_destination(entries["key"])
    group_sizes = np.diff(offsets)
    # Skip entries whose trigger is unique after deduplication, since they have nothing to match.
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    offsets = lengths_to_offsets(group_sizes)
    for batch_slice in chunk_slices(group_sizes, _ENTRIES_PER_BATCH):
        span_batches.append(
            parser.repeats(
                entries.take(
                    order[offsets[batch_slice.start] : offsets[batch_slice.stop]]
                )
            )
        )
    spans = merge_spans(np.concatenate(span_batches))
    return {name: np.ascontiguousarray(spans[name]) for name in SPAN.names}


def _remove_spans(
    whole_characters: bool, chunk: pa.Table, repeats: pa.Table
) -> Columns:
    chunk = chunk.sort_by("doc_id")
    data, offsets = flatten_bytes(chunk["text"])
    spans = merge_spans(
        np.rec.fromarrays([repeats[name].to_numpy() for name in SPAN.names], SPAN)
    )
    rows = np.searchsorted(chunk["doc_id"].to_numpy(), spans["doc_id"])
    starts, ends = spans["start"] + offsets[rows], spans["end"] + offsets[rows]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    relative_positions = [
        pa.array(positions - offsets[rows], pa.int32()) for positions in (starts, ends)
    ]
    return {
        **dict(zip(chunk.column_names, chunk.columns)),
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(
            pa.StructArray.from_arrays(relative_positions, ["start", "end"]),
            span_offsets,
        ),
        "kept": to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
