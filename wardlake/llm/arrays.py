"""NumPy and Arrow helpers for the work inside tasks.

A ragged collection is a flat array together with its *bounds*: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd integer nearest to 2^64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items of the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of a ragged collection, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for all pairs."""
    bounds = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - bounds[:-1], lengths)
    numbers += np.arange(len(numbers))
    return numbers


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the columns changes."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions, each of which is smaller than ``limit`` without its last item."""
    return (
        slice(*ends)
        for ends in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fold unsigned values into 64-bit hashes, so that their order matters."""
    state = (state ^ values) * HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    state *= HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find in bulk: given each node's smallest known relative, the same after linking ``a`` with ``b``."""
    roots = roots.copy()
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as a single array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and bounds of lists of numbers."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binary values, with null as empty."""
    texts = to_single_array(texts.cast(pa.large_binary())).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each item of a ragged collection as one binary value, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """The words of some texts, as a ragged collection of places in a vocabulary."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(filled)[parts.offsets.to_numpy()],
    )
