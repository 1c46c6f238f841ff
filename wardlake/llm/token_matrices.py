"""Build training-ready token matrices with best-fit-decreasing packing (Ding et al., 2024).

Each sequence is stored as one Parquet row. Its token ids and position ids are fixed-size binary values, so a data
loader can use any contiguous range of rows as a matrix without parsing.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten, sort_array, struct
from tokenizers import Tokenizer

from wardlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    run_offsets,
    to_single_array,
)
from wardlake.llm.encoding import encoder_for
from wardlake.llm.frames import (
    Columns,
    assign_shards,
    select_id_and_text,
    map_batches,
    map_groups,
    num_partitions_for,
    total_text_bytes,
)

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens int, dtype string, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, pieces array<int>
"""


def pack_token_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per packed sequence.

    ``input_ids`` and ``position_ids`` each hold ``capacity`` integers of the NumPy type ``dtype``; after the first
    ``n_tokens`` they are padded with ``pad_id`` and 0 respectively. Positions restart at 0 for each segment.
    ``cu_seqlens`` holds the cumulative segment lengths starting at 0, as expected by variable-length attention, and
    ``doc_ids`` and ``pieces`` identify each segment's source document and chunk. Each document is encoded as its token
    ids followed by ``end_id``. Only documents longer than ``capacity`` are split, and no tokens are dropped. Shards of
    about ``shard_bytes`` of text are packed independently.

    All rows are packed, including those with null or duplicate ids. Null or empty text is encoded as just ``end_id``.
    Ties are broken by id, so the result is deterministic. Other columns are ignored, and empty input produces empty
    output.
    """
    max_value = max(
        *Tokenizer.from_file(tokenizer_path).get_vocab().values(),
        end_id,
        pad_id,
        capacity - 1,
    )
    dtype = "<u2" if max_value < 1 << 16 else "<u4"
    texts = select_id_and_text(docs, id_col, text_col)
    tokenize = partial(_tokenize_and_split, tokenizer_path, capacity, end_id, dtype)
    chunks = map_batches(
        texts, tokenize, "doc_id long, piece int, length long, ids binary", "text"
    )
    sharded = assign_shards(
        chunks, texts, "ids", num_partitions_for(total_text_bytes(texts), shard_bytes)
    )
    return map_groups(
        sharded,
        "shard",
        partial(_pack_shard, capacity, pad_id, dtype),
        _SEQUENCE_SCHEMA,
    )


def write_token_matrices(packed: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads from it."""
    packed.write.option("parquet.block.size", 32 << 20).parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Return the token or position ids of a non-empty batch as a matrix for a data loader, one row per sequence."""
    return (
        flatten_bytes(sequences[column])[0]
        .view(sequences["dtype"][0].as_py())
        .reshape(len(sequences), -1)
    )


def unpack_documents(packed: DataFrame) -> DataFrame:
    """Reconstruct ``doc_id, ids`` from packed sequences. Assumes the original document ids were unique."""
    schema = "doc_id long, piece int, ids array<int>"
    segments = map_batches(
        packed.drop("position_ids"), _unpack_segments, schema, "input_ids"
    )
    sorted_chunks = sort_array(collect_list(struct("piece", "ids")))
    return segments.groupBy("doc_id").agg(flatten(sorted_chunks["ids"]).alias("ids"))


class GapTree:
    """A segment tree over gap sizes 0 to ``capacity``. Each node stores the largest available gap in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._widest = [0] * (2 * self._leaves)

    def tightest(self, length: int) -> int | None:
        """Return the smallest available gap of at least ``length``, or None if there is none."""
        if self._widest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._widest[2 * node] < length)
        return node - self._leaves

    def offer(self, gap: int, available: bool) -> None:
        node = self._leaves + gap
        self._widest[node] = gap if available else 0
        while node := node // 2:
            self._widest[node] = max(self._widest[2 * node], self._widest[2 * node + 1])


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Place each chunk, in input order, in the smallest gap that fits it, and return the assigned sequence ids."""
    tree, num_sequences = GapTree(capacity), 0
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence_ids = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gap = tree.tightest(length)
        if gap is None:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            tree.offer(gap, bool(sequences_by_gap[gap]))
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            tree.offer(gap - length, True)
        sequence_ids[i] = sequence_id
    return sequence_ids


def _tokenize_and_split(
    tokenizer_path: str, capacity: int, end_id: int, dtype: str, batch: pa.RecordBatch
) -> Columns:
    chunks = encoder_for(tokenizer_path).pieces(batch["text"], capacity, end_id)
    return {
        "doc_id": batch["doc_id"].take(chunks.rows),
        "piece": chunks.numbers,
        "length": chunks.lengths,
        "ids": to_binary_array(
            chunks.ids.astype(dtype), lengths_to_offsets(chunks.lengths)
        ),
    }


def _pack_shard(capacity: int, pad_id: int, dtype: str, shard: pa.Table) -> Columns:
    shard = shard.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "ids")),
        ]
    )
    sequences = pack_best_fit(shard["length"].to_numpy(), capacity)
    segments = shard.take(np.argsort(sequences, kind="stable"))
    lengths = segments["length"].to_numpy()
    sequence_bounds = run_offsets(np.sort(sequences))
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[sequence_bounds])
    num_sequences = len(sequence_bounds) - 1

    token_mask = np.arange(capacity) < n_tokens[:, None]
    ids = np.full(token_mask.shape, pad_id, dtype)
    positions = np.zeros(token_mask.shape, dtype)
    ids[token_mask] = flatten_bytes(segments["ids"])[0].view(dtype)
    position_range = np.arange(capacity, dtype=dtype)
    positions[token_mask] = np.concatenate(
        [position_range[:length] for length in lengths.tolist()]
    )
    segment_ends = (
        token_offsets[1:]
        - token_offsets[sequence_bounds][parent_indices(sequence_bounds)]
    )
    row_indices = np.arange(num_sequences + 1)
    return {
        "sequence_id": (shard["shard"][0].as_py() << 32) + row_indices[:-1],
        "n_tokens": n_tokens,
        "dtype": [dtype] * num_sequences,
        "input_ids": to_binary_array(ids.ravel(), row_indices * capacity),
        "position_ids": to_binary_array(positions.ravel(), row_indices * capacity),
        "cu_seqlens": to_list_array(
            np.insert(segment_ends, sequence_bounds[:-1], 0),
            sequence_bounds + row_indices,
        ),
        "doc_ids": to_list_array(to_single_array(segments["doc_id"]), sequence_bounds),
        "pieces": to_list_array(to_single_array(segments["piece"]), sequence_bounds),
    }


def _unpack_segments(sequences: pa.RecordBatch) -> Columns:
    ids = as_matrix(sequences)
    token_mask = np.arange(ids.shape[1]) < sequences["n_tokens"].to_numpy()[:, None]
    deltas = np.diff(flatten_lists(sequences["cu_seqlens"])[0])
    return {
        "doc_id": pc.list_flatten(sequences["doc_ids"]),
        "piece": pc.list_flatten(sequences["pieces"]),
        "ids": to_list_array(
            ids[token_mask].astype(np.int32), lengths_to_offsets(deltas[deltas > 0])
        ),
    }
