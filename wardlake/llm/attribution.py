"""Count tokens per field or section by tokenizing the whole text once.

Tokenizing each field separately gives wrong counts, because a token can span a boundary, such as a word token that
includes its leading space. Instead, token character spans are joined to the sections, so a document's counts always
sum to the number of tokens that a model would see.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, length, lit, struct

from wardlake.functions.columns import ColumnOrName, as_column, coalesce_zero
from wardlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from wardlake.llm.encoding import encoder_for
from wardlake.llm.frames import Columns, select_id_and_text, map_batches

ATTRIBUTION_RULES = ("first", "last", "most")

_COUNTS_SCHEMA = (
    "doc_id long, section string, start long, end long, n_tokens long, n_crossing long"
)


def attribute_tokens(
    docs: DataFrame,
    sections: ColumnOrName,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    rule: str = "most",
) -> DataFrame:
    """Count the tokens in each document section. Returns ``doc_id, section, start, end, n_tokens, n_crossing``.

    ``sections`` is an array of ``name, start, end`` structs with zero-based, end-exclusive code point offsets.
    Depending on ``rule``, a token that crosses a boundary is assigned to the section containing its ``first``
    character, its ``last`` character, or ``most`` of its characters, with ties going to the earliest section.
    ``n_crossing`` is the number of boundary-crossing tokens assigned to the section.

    Sections are clipped to the text, and any overlap belongs to the section that starts first. Null sections and
    sections with a null endpoint are ignored. Text outside all sections is reported under a null name, as is an empty
    document without sections. Null text is treated as empty, and long texts are not truncated. Every row is counted,
    including rows with null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    spans = (
        as_column(sections)
        .cast("array<struct<name: string, start: long, end: long>>")
        .alias("sections")
    )
    texts = select_id_and_text(docs, id_col, text_col, spans)
    return map_batches(
        texts, partial(_attribute_batch, tokenizer_path, rule), _COUNTS_SCHEMA, "text"
    )


def consecutive_sections(**ends: Column) -> Column:
    """Build an array of contiguous sections starting at offset 0, given each section's name and end offset."""
    starts = [lit(0), *ends.values()]
    spans = (
        struct(
            lit(name).alias("name"),
            start.cast("long").alias("start"),
            end.cast("long").alias("end"),
        )
        for (name, end), start in zip(ends.items(), starts)
    )
    return array(*spans)


def concat_fields_with_sections(separator: str, *fields: str) -> tuple[Column, Column]:
    """Concatenate fields with a separator after each, treating nulls as empty. Return the text and its sections."""
    ends, end = {}, lit(0)
    for name in fields:
        end = ends[name] = end + coalesce_zero(length(name)) + len(separator)
    text = concat_ws(separator, *(coalesce(name, lit("")) for name in fields), lit(""))
    return text, consecutive_sections(**ends)


def _build_intervals(
    sections: list[dict | None] | None, text_length: int
) -> list[tuple[str | None, int, int]]:
    """Return non-overlapping intervals that cover the whole text: the sections and the gaps between them."""
    valid_sections = [
        span
        for span in sections or []
        if span and span["start"] is not None and span["end"] is not None
    ]
    intervals, cursor = [], 0
    for section in sorted(
        valid_sections, key=lambda span: (span["start"], span["end"])
    ):
        start = min(max(section["start"], cursor), text_length)
        if start > cursor:
            intervals.append((None, cursor, start))
        cursor = min(max(section["end"], start), text_length)
        intervals.append((section["name"], start, cursor))
    return (
        intervals
        if intervals and cursor == text_length
        else [*intervals, (None, cursor, text_length)]
    )


def _attribute_batch(tokenizer_path: str, rule: str, batch: pa.RecordBatch) -> Columns:
    lengths = pc.utf8_length(batch["text"]).fill_null(0).to_numpy()
    intervals_by_doc = [
        _build_intervals(*doc)
        for doc in zip(batch["sections"].to_pylist(), lengths.tolist())
    ]
    doc_indices = parent_indices(
        lengths_to_offsets(np.array([len(intervals) for intervals in intervals_by_doc]))
    )
    names, starts, ends = zip(
        *(interval for intervals in intervals_by_doc for interval in intervals)
    )

    # Use offsets into the concatenated texts, so that one searchsorted call maps all tokens to their intervals.
    tokens = encoder_for(tokenizer_path, True).encode(batch["text"])
    doc_offsets = lengths_to_offsets(lengths)
    base_offsets = np.repeat(doc_offsets[:-1], np.diff(tokens.bounds))
    token_ends = np.maximum(tokens.ends, 1) + base_offsets
    token_starts = np.minimum(tokens.starts + base_offsets, token_ends - 1)
    boundaries = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
    interval_indices = np.searchsorted(boundaries, token_starts, "right") - 1
    crossing_indices = np.flatnonzero(token_ends > boundaries[1:][interval_indices])
    interval_indices[crossing_indices] = _assign_crossing_tokens(
        rule, boundaries, token_starts[crossing_indices], token_ends[crossing_indices]
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "section": names,
        "start": starts,
        "end": ends,
        "n_tokens": np.bincount(interval_indices, minlength=len(doc_indices)),
        "n_crossing": np.bincount(
            interval_indices[crossing_indices], minlength=len(doc_indices)
        ),
    }


def _assign_crossing_tokens(
    rule: str, boundaries: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the interval index that ``rule`` assigns to each token spanning multiple intervals."""
    first, last = (
        np.searchsorted(boundaries, positions, "right") - 1
        for positions in (starts, ends - 1)
    )
    if rule != "most":
        return first if rule == "first" else last
    offsets = lengths_to_offsets(last - first + 1)
    token_indices = parent_indices(offsets)
    interval_indices = concat_ranges(first, last - first + 1)
    overlap = np.minimum(
        ends[token_indices], boundaries[interval_indices + 1]
    ) - np.maximum(starts[token_indices], boundaries[interval_indices])
    return interval_indices[np.lexsort((-overlap, token_indices))[offsets[:-1]]]
