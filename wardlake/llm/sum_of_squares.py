"""Pack documents into training sequences with the sum-of-squares bin packing algorithm (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of exactly ``g`` tokens. Each chunk is
placed to minimize the sum of ``N(g)^2``. This keeps gap sizes diverse, so later chunks tend to find an exact fit.
"""

from __future__ import annotations

import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.arrays import to_list_array, lengths_to_offsets
from wardlake.llm.encoding import encoder_for
from wardlake.llm.frames import (
    Columns,
    assign_shards,
    select_id_and_text,
    map_batches,
    map_groups,
    num_partitions_for,
)
from wardlake.sources.scratch import snapshot

_PIECE_KEY_COLUMNS = ["doc_id", "piece", "ids_crc32"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Tokenize and pack documents, returning the sequence and offset assigned to each chunk.

    The output columns are ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split,
    into full chunks plus a remainder; ``start`` is the chunk's token offset in its document. Chunks in a sequence are
    contiguous from offset 0. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers, and
    ``with_ids`` adds the ``ids`` column. Shards of about ``shard_pieces`` chunks are packed independently, which wastes
    about half a sequence per shard.

    All rows are packed, including those with null or duplicate ids, as in an upsampled data mix. Null or empty text is
    encoded as just ``end_id``. Ties are broken by id, so the result is deterministic. Other columns are ignored, and
    empty input produces empty output.
    """
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    tokenize = partial(_tokenize_and_split, tokenizer_path, capacity, end_id)
    chunks = snapshot(
        map_batches(
            select_id_and_text(docs, id_col, text_col), tokenize, schema, "text"
        )
    )
    num_shards = num_partitions_for(chunks.count, shard_pieces)
    sharded = assign_shards(
        chunks.rows, chunks.rows.where("piece = 0"), "ids_crc32", num_shards
    )
    return map_groups(
        sharded,
        "shard",
        partial(_pack_shard, capacity),
        f"{schema}, sequence_id long, offset long",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return each chunk's sequence id and offset. Ties are broken by best fit.

    The original algorithm assumes an unbounded stream and opens sequences eagerly. Here the total length is known, so
    once enough sequences are open to hold it, a new one is opened only for a chunk that fits in no existing sequence.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    min_sequences = -(-int(lengths.sum()) // capacity)
    num_sequences = 0
    max_cost = np.iinfo(np.int64).max
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gap = capacity
        if length < capacity:
            # Change in the sum of squares: N(old gap) drops by 1, and N(new gap) rises by 1 unless the fit is exact.
            costs = 2 * (
                gap_counts[: capacity - length] - gap_counts[length:capacity] + 1
            )
            costs[0] -= 1
            costs[gap_counts[length:capacity] == 0] = max_cost
            best = int(costs.argmin())
            if costs[best] < (
                max_cost
                if num_sequences >= min_sequences
                else 2 * gap_counts[capacity - length] + 2
            ):
                gap = length + best
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _tokenize_and_split(
    tokenizer_path: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    chunks = encoder_for(tokenizer_path).pieces(batch["text"], capacity, end_id)
    ids = chunks.ids.astype("<u4")
    offsets = lengths_to_offsets(chunks.lengths)
    return {
        "doc_id": batch["doc_id"].take(chunks.rows),
        "piece": chunks.numbers,
        "start": chunks.numbers * capacity,
        "length": chunks.lengths,
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ],
        "ids": to_list_array(chunks.ids, offsets),
    }


def _pack_shard(capacity: int, shard: pa.Table) -> Columns:
    shard = shard.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
        ]
    )
    local_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
    global_ids = (shard["shard"][0].as_py() << 32) + local_ids
    return {
        **dict(zip(shard.column_names, shard.columns)),
        "sequence_id": global_ids,
        "offset": offsets,
    }
