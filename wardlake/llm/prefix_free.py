"""Prefix-free parsing (Boucher et al., 2019) for sorting suffixes to a fixed depth.

A *trigger* is a text window selected by a rolling hash, and a *phrase* runs from one trigger to the end of the next.
Every suffix of the corpus is a phrase suffix followed by a suffix of the *parse*, the sequence of phrases. Phrase
suffixes are prefix-free, so corpus suffixes sort first by the rank of their phrase suffix in the *dictionary* of
distinct phrases, then by the rank of the parse suffix that follows.

Here a window is a trigger if its first or last 8-byte k-mer has the minimum hash (a closed syncmer; Edgar, 2021).
Unlike selecting by hash modulo, this bounds the phrase length: the first ``depth`` bytes of a suffix always contain
its entire phrase suffix. Suffixes that match to that depth therefore share a closing trigger, so the dictionary and
the parse can be partitioned by trigger and sorted in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    combine_hashes,
    concat_ranges,
    run_offsets,
)

_PIECE_SIZE = 8
# Number of suffixes parsed per batch. In periodic text, each suffix has its own phrase.
_BATCH_SIZE = 1 << 18

SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])


class ParseResult(NamedTuple):
    """Phrase occurrences: suffixes of text ``row`` that start in ``[first, last)`` share the closing ``trigger``."""

    key: np.ndarray
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray

    def where(self, mask: np.ndarray) -> ParseResult:
        return ParseResult(*(column[mask] for column in self))


@dataclass(frozen=True)
class Parser:
    """Finds suffixes whose first ``depth`` bytes match those of an earlier suffix.

    An *entry* is a self-contained record of a phrase occurrence that can be shuffled independently. It holds the hash
    of the closing trigger (``key``), the trigger's position, the range of distances before it at which the suffixes
    start (``near`` to ``far``), and the phrase plus the following parse, up to the depth of those suffixes (``text``).
    All texts are aligned so that the trigger is at the same offset.
    """

    depth: int

    def __post_init__(self) -> None:
        if not _PIECE_SIZE + 2 <= self.depth < 1 << 15:
            raise ValueError(
                f"repeats must be {_PIECE_SIZE + 2} to {(1 << 15) - 1} bytes long"
            )

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.depth - _PIECE_SIZE) // 2

    @property
    def entry(self) -> np.dtype:
        content_fields = [
            ("near", "<i2"),
            ("far", "<i2"),
            ("text", "u1", self.reach + self.depth - 1),
        ]
        return np.dtype(
            [
                ("key", "<i8"),
                ("doc_id", "<i8"),
                ("trigger", "<i4"),
                ("content", content_fields),
            ]
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseResult]:
        """Parse concatenated texts, skipping suffixes that are shorter than ``depth`` within their own text."""
        for start in range(0, len(data) - self.depth + 1, _BATCH_SIZE):
            batch = data[start : start + _BATCH_SIZE + self.depth - 1]
            kmers = np.ndarray(len(batch) - _PIECE_SIZE + 1, "<u8", batch, strides=(1,))
            positions = self._triggers(kmers)
            key = np.zeros(len(positions), np.uint64)
            for shift in (*range(0, self.reach, _PIECE_SIZE), self.reach):
                key = combine_hashes(key, kmers[shift:][positions])

            trigger = positions + start
            row = np.searchsorted(offsets, trigger, "right") - 1
            first = np.maximum(np.concatenate([[start], trigger[:-1]]), offsets[row])
            last = np.minimum(
                np.minimum(trigger, start + _BATCH_SIZE),
                offsets[row + 1] - self.depth + 1,
            )
            yield ParseResult(key.view(np.int64), row, first, last, trigger).where(
                first < last
            )

    def _triggers(self, kmers: np.ndarray) -> np.ndarray:
        hashes = window_min = ((kmers * HASH_MULTIPLIER) >> np.uint64(32)).astype(
            np.uint32
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        return np.flatnonzero(
            (window_min == hashes[: -self.reach]) | (window_min == hashes[self.reach :])
        )

    def surroundings(self, data: np.ndarray) -> np.ndarray:
        """Return a sliding window view whose row ``i`` is the context an entry can store for a trigger at ``i``."""
        return sliding_window_view(
            np.pad(data, (self.reach, self.depth)), self.reach + self.depth - 1
        )

    def entries(
        self,
        parse: ParseResult,
        context_windows: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        entries = np.empty(len(parse.key), self.entry)
        entries["key"], entries["doc_id"] = parse.key, doc_ids[parse.row]
        entries["trigger"] = parse.trigger - offsets[parse.row]
        entries["content"]["text"] = context_windows[parse.trigger]
        return self._narrowed(
            entries, parse.trigger - parse.last + 1, parse.trigger - parse.first
        )

    def _narrowed(
        self, entries: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Restrict entries in place to the suffixes from ``near`` to ``far``, and zero the bytes they don't cover."""
        content = entries["content"]
        columns = np.arange(self.reach + self.depth - 1)
        starts = self.reach - np.arange(self.reach + 1)[:, None]
        content["near"], content["far"] = near, far
        content["text"] *= (columns >= starts)[far] & (columns < starts + self.depth)[
            near
        ]
        return entries

    def scattered(self, entries: np.ndarray) -> np.ndarray:
        """Explode into one entry per suffix, keyed by a hash of all its bytes, to spread a hot trigger across tasks."""
        near, far = (
            entries["content"][name].astype(np.int64) for name in ("near", "far")
        )
        distances = concat_ranges(near, far - near + 1)
        exploded = self._narrowed(
            np.repeat(entries, far - near + 1), distances, distances
        )
        texts = exploded["content"]["text"]
        key = np.zeros(len(exploded), np.uint64)
        for kmers in (
            np.pad(texts, ((0, 0), (0, -texts.shape[1] % _PIECE_SIZE))).view("<u8").T
        ):
            key = combine_hashes(key, kmers)
        exploded["key"] = key.view(np.int64)
        return exploded

    def without_copies(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate entries by content, returning the first occurrences and the spans covered by the duplicates.

        Entries must be in corpus order. Identical phrases followed by the same parse suffix are adjacent in the suffix
        array, so one representative is enough.
        """
        content = np.ascontiguousarray(
            entries["content"].view(f"V{self.entry['content'].itemsize}")
        )
        codes = (
            to_binary_array(content, np.arange(len(entries) + 1))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        near, far = (entries["content"][name][~is_first] for name in ("near", "far"))
        return entries[is_first], self._spans(entries, ~is_first, near, far)

    def suffix_order(
        self, entries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distance before the trigger, with the entry indices sorted by the suffix that starts there.

        Also yields the offsets of the runs of suffixes whose first ``depth`` bytes match. Phrase suffixes of different
        lengths never match.
        """
        content = entries["content"]
        window_size = self.reach + _PIECE_SIZE
        parse_order = np.argsort(
            _rows_as_byte_strings(content["text"][:, self.reach :]), kind="stable"
        )
        texts, near, far = (
            content[name][parse_order] for name in ("text", "near", "far")
        )
        mismatches = texts[1:, self.reach :] != texts[:-1, self.reach :]
        lcp = np.concatenate(
            [[0], np.where(mismatches.any(1), mismatches.argmax(1), self.depth)]
        )

        _, first_indices, phrase_ids = np.unique(
            _rows_as_byte_strings(texts[:, : self.reach + window_size]),
            return_index=True,
            return_inverse=True,
        )
        dictionary = texts[first_indices, : self.reach + window_size]
        suffix_ranks = np.unique(
            _rows_as_byte_strings(dictionary[:, self.reach :]), return_inverse=True
        )[1]
        for distance in range(1, self.reach + 1):
            # Rank each dictionary suffix by its first byte, then by the rank of the remaining bytes.
            leading_bytes = dictionary[:, self.reach - distance].astype(np.int64)
            suffix_ranks = np.unique(
                leading_bytes * len(dictionary) + suffix_ranks, return_inverse=True
            )[1]
            active = np.flatnonzero((near <= distance) & (distance <= far))
            sorted_ranks, positions = np.divmod(
                np.sort(suffix_ranks[phrase_ids[active]] * len(texts) + active),
                len(texts),
            )
            parse_group_ids = np.cumsum(lcp < self.depth - distance)
            yield distance, parse_order[positions], run_offsets(
                sorted_ranks, parse_group_ids[positions]
            )

    def repeats(self, entries: np.ndarray) -> np.ndarray:
        """Return the spans of all but the earliest suffix in each matching run. Entries must be in corpus order."""
        is_repeat = np.zeros((len(entries), self.reach + 2), np.int8)
        for distance, order, offsets in self.suffix_order(entries):
            is_repeat[order, distance] = order != np.repeat(
                np.minimum.reduceat(order, offsets[:-1]), np.diff(offsets)
            )
        rows, edges = np.nonzero(np.diff(is_repeat, axis=1))
        return self._spans(entries, rows[::2], edges[::2] + 1, edges[1::2])

    def _spans(
        self, entries: np.ndarray, rows: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        spans = np.empty(len(near), SPAN)
        triggers = entries["trigger"][rows]
        spans["doc_id"] = entries["doc_id"][rows]
        spans["start"], spans["end"] = triggers - far, triggers - near + self.depth
        return spans


def _rows_as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that sort lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them in corpus order."""
    doc_ids, rows = np.unique(spans["doc_id"], return_inverse=True)
    starts = np.sort((rows << 32) + spans["start"])
    ends = np.sort((rows << 32) + spans["end"])
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    merged = np.empty(len(starts), SPAN)
    merged["doc_id"], merged["start"], merged["end"] = (
        doc_ids[starts >> 32],
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
    )
    return merged
