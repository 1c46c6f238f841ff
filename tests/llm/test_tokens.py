"""Tests for token encoding, packing and counting against the tokenizer itself and naive reference packers."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_texts
from wardlake.llm import queries
from wardlake.llm.attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
)
from wardlake.llm.encoding import Encoder, tokenizer_file
from wardlake.llm.sum_of_squares import pack_documents, pack_sum_of_squares
from wardlake.llm.token_matrices import (
    as_matrix,
    pack_best_fit,
    pack_token_matrices,
    unpack_documents,
    write_token_matrices,
)

WORDS = tokenizer_file(queries.WORD_TOKENIZER)
BYTES = tokenizer_file(queries.BYTE_TOKENIZER)
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}
EDGE_CASE_FRAGMENTS = [
    *"aZé à.,!'s\n\t\r1ΣİJ́̌ \u0085 　\x1c\x7f🙂漢",
    "  ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
    "É×",
    "'ll",
]
SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def reference_encode(path: str, text: str | None):
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(rng, 20_000),
        *(prose(rng, rng.randrange(30)) for _ in range(200)),
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("path", [WORDS, BYTES])
@pytest.mark.parametrize("with_offsets", [False, True])
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(path, with_offsets, texts):
    encoder = Encoder(TOKENIZERS[path], with_offsets)
    assert encoder.by_word
    for _ in ("with an empty cache", "from the cache"):
        tokens = encoder.encode(pa.array(texts, pa.string()))
        for text, (start, end) in zip(texts, pairwise(tokens.bounds)):
            assert tokens.ids[start:end].tolist() == reference_encode(path, text).ids
            if with_offsets:
                assert (
                    list(zip(tokens.starts[start:end], tokens.ends[start:end]))
                    == reference_encode(path, text).offsets
                )


def test_encoder_falls_back_to_full_text_when_tokens_can_span_words():
    tokenizer = Tokenizer.from_file(BYTES)
    text = "one.\n\n two,three"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    encoder = Encoder(tokenizer)
    assert not encoder.by_word
    assert encoder.encode(pa.array([text])).ids.tolist() == tokenizer.encode(text).ids


def test_each_placement_minimizes_sum_of_squares():
    lengths, gaps = np.random.default_rng(11).integers(1, 21, 400), []

    def placement_cost(sequence: int, length: int) -> int:
        new_gaps = [*gaps, 20]
        new_gaps[sequence] -= length
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 20)

    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if not candidates or 20 * len(gaps) < lengths.sum():
            candidates.append(len(gaps))
        assert sequence in candidates
        assert placement_cost(sequence, length) == min(
            placement_cost(candidate, length) for candidate in candidates
        )
        gaps += [20] * int(sequence == len(gaps))
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length


def test_best_fit_selects_smallest_sufficient_gap():
    lengths, gaps = np.random.default_rng(12).integers(1, 33, 500), []
    for length, sequence in zip(lengths, pack_best_fit(lengths, 32)):
        best_gap = min((gap for gap in gaps if gap >= length), default=32)
        gaps += [32] * int(sequence == len(gaps))
        assert gaps[sequence] == best_gap
        gaps[sequence] -= length


def validate_and_count_sequences(plan, rows: list[tuple], capacity: int) -> int:
    """Assert that a plan packs exactly the rows' pieces with no gaps or overflow, and return the sequence count."""
    expected = []
    placements = collect_records(plan)
    sequence_lengths = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_encode(WORDS, text).ids, 0], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected.append(
                (doc_id, start // capacity, start, len(piece), zlib.crc32(piece))
            )
    assert_same_rows(
        [
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in placements
        ],
        expected,
    )
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_plan_preserves_edge_case_and_duplicate_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "no id"),
        (3, "another text"),
        *[(7, "the same row")] * 300,
    ]
    plan = pack_documents(
        documents(spark, rows), WORDS, capacity=64, with_ids=True, shard_pieces=400
    )
    validate_and_count_sequences(plan, rows, 64)
    assert all(
        zlib.crc32(np.array(row.ids, "<u4")) == row.ids_crc32
        for row in collect_records(plan)
    )


def test_packed_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_dir):
    plan = queries.packed_sequences(spark, medium_dir).toArrow()
    num_sequences = validate_and_count_sequences(
        plan, list(load_texts(medium_dir).items()), 2048
    )
    assert num_sequences <= 1.01 * plan["length"].to_numpy().sum() / 2048 + 1


@pytest.mark.parametrize(("path", "pad_id"), [(WORDS, 9), (BYTES, 70_000)])
def test_written_token_matrices_round_trip(spark, tmp_path, path, pad_id):
    rows = [*make_edge_case_rows(), (None, "no id")]
    packed = pack_token_matrices(
        documents(spark, rows),
        path,
        capacity=64,
        end_id=5,
        pad_id=pad_id,
        shard_bytes=50_000,
    )
    written = write_token_matrices(packed, str(tmp_path / "matrices"))
    assert_same_rows(
        unpack_documents(written),
        [(doc_id, [*reference_encode(path, text).ids, 5]) for doc_id, text in rows],
    )

    table = written.toArrow()
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
    for row, ids, positions in zip(
        collect_records(table), as_matrix(table), as_matrix(table, "position_ids")
    ):
        expected_positions = [
            i for start, end in pairwise(row.cu_seqlens) for i in range(end - start)
        ]
        assert positions.tolist() == expected_positions + [0] * (64 - row.n_tokens)
        assert ids[row.n_tokens :].tolist() == [pad_id] * (64 - row.n_tokens)


def test_token_matrices_preserve_duplicate_rows(spark):
    (sequence,) = collect_records(
        pack_token_matrices(documents(spark, [(1, "a")] * 3), WORDS, capacity=8)
    )
    assert (sequence.doc_ids, sequence.cu_seqlens) == ([1, 1, 1], [0, 2, 4, 6])


@pytest.mark.parametrize(
    "pack",
    [
        partial(pack_documents, shard_pieces=400),
        partial(pack_token_matrices, shard_bytes=400 * 70),
    ],
)
def test_sharding_of_duplicate_rows_is_balanced_and_order_independent(spark, pack):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(doc_id if doc_id % 2 else None, "a b c") for doc_id in range(3200)]
    forward, backward = (
        pack(documents(session, rows[::step]), WORDS, capacity=4).toArrow()
        for step in (1, -1)
    )
    shard_sizes = Counter(
        sequence_id >> 32 for sequence_id in forward["sequence_id"].to_pylist()
    )
    assert shard_sizes.total() == len(rows) and max(shard_sizes.values()) < 600
    assert forward.sort_by("sequence_id") == backward.sort_by("sequence_id")


def test_token_matrices_query_preserves_all_tokens_with_low_padding(spark, medium_dir):
    packed = queries.token_matrices(spark, medium_dir)
    end_id = queries.WORD_END_OF_TEXT
    expected = {
        doc_id: [*reference_encode(WORDS, text).ids, end_id]
        for doc_id, text in load_texts(medium_dir).items()
    }
    assert dict(collect_rows(unpack_documents(packed))) == expected
    assert packed.count() <= 1.01 * sum(map(len, expected.values())) / 2048 + 1


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_attribution_matches_per_character_reference(spark, path, rule):
    rng, rows, expected = random.Random(13), [], []
    for doc_id, text in make_edge_case_rows():
        spans = list(
            pairwise(
                sorted(
                    [0, len(text or ""), *rng.choices(range(len(text or "") + 1), k=12)]
                )
            )
        )
        char_to_section = [
            i for i, (start, end) in enumerate(spans) for _ in range(start, end)
        ]
        token_counts, crossing_counts = Counter(), Counter()
        for start, end in reference_encode(path, text).offsets:
            sections = char_to_section[start:end]
            section = {
                "first": sections[0],
                "last": sections[-1],
                "most": max(sections, key=sections.count),
            }[rule]
            token_counts[section] += 1
            crossing_counts[section] += len(set(sections)) > 1
        rows.append((doc_id, text, [(str(i), *span) for i, span in enumerate(spans)]))
        expected += [
            (doc_id, str(i), *span, token_counts[i], crossing_counts[i])
            for i, span in enumerate(spans)
        ]
    assert_same_rows(
        attribute_tokens(
            documents(spark, rows, SECTIONED_DOCS_SCHEMA), "parts", path, rule=rule
        ),
        expected,
    )


def test_attribution_handles_overlapping_invalid_and_missing_sections(spark):
    sections = [("late", 5, 99), ("early", 3, 7), None, ("open", 1, None)]
    rows = [
        (1, "one two three", sections),
        (None, "one", None),
        (2, None, []),
        (2, None, []),
    ]
    expected = [
        (1, None, 0, 3, 1, 0),
        (1, "early", 3, 7, 1, 0),
        (1, "late", 7, 13, 1, 0),
        (None, None, 0, 3, 1, 0),
    ]
    result = attribute_tokens(
        documents(spark, rows, SECTIONED_DOCS_SCHEMA), "parts", BYTES
    )
    assert_same_rows(result, expected + [(2, None, 0, 0, 0, 0)] * 2)


def test_token_with_leading_space_crosses_field_boundary(spark):
    docs = documents(
        spark,
        [(1, "one", None, "two three")],
        "doc_id long, title string, note string, body string",
    )
    text, sections = concat_fields_with_sections(" ", "title", "note", "body")
    result = attribute_tokens(docs.withColumn("text", text), sections, BYTES)
    assert_same_rows(
        result.drop("doc_id", "start", "end"),
        [("title", 2, 0), ("note", 0, 0), ("body", 3, 1)],
    )


def test_section_token_counts_sum_to_document_totals(spark, small_dir):
    totals = defaultdict(int)
    for row in collect_records(queries.section_token_counts(spark, small_dir)):
        assert row.section in ("lead", "body", "closing")
        totals[row.doc_id] += row.n_tokens
    assert totals == {
        doc_id: len(reference_encode(BYTES, text).ids)
        for doc_id, text in load_texts(small_dir).items()
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SECTIONED_DOCS_SCHEMA)
    results = (
        pack_documents(docs, WORDS),
        pack_token_matrices(docs, WORDS),
        attribute_tokens(docs, "parts", BYTES),
    )
    assert [result.count() for result in results] == [0, 0, 0]
