"""Tests for exact substring deduplication, checked against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    reference_substring_dedup,
    load_texts,
)
from wardlake.llm.prefix_free import Parser
from wardlake.llm.queries import repeated_passages
from wardlake.llm.repeats import remove_repeats


def collect_dedup_results(result) -> dict:
    return {
        row.doc_id: ([(span["start"], span["end"]) for span in row.spans], row.kept)
        for row in collect_records(result)
    }


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    passage = prose(rng, 40)
    original = prose(rng, 300)
    long_text = prose(rng, 100_000)
    texts = [
        f"{prose(rng, rng.randrange(20))}{passage}{prose(rng, rng.randrange(20))}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(25)) for _ in range(30)]
    texts += [
        original[start : start + rng.randint(90, 110)] for start in range(0, 1500, 17)
    ]
    texts += ["".join(rng.choices("\0a", [1, 30], k=600)) for _ in range(10)]
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "ab" * 300,
        "z" * 300_000,
        long_text,
        long_text[200_000:300_000],
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "hot_count"), [(100, 50_000), (100, 5), (37, 20), (10, 50_000)]
)
def test_removed_spans_match_brute_force(spark, length, hot_count):
    texts = make_edge_case_texts()
    result = remove_repeats(
        documents(spark, texts.items()), min_bytes=length, hot_count=hot_count
    )
    assert collect_dedup_results(result) == reference_substring_dedup(texts, length)


def test_prefix_free_parse_yields_sorted_suffixes():
    rng, parser = random.Random(4), Parser(24)
    text = "".join(rng.choices(["abracadabra ", "banana ", "abba "], k=300)).encode()
    data = np.frombuffer(text, np.uint8)
    bounds = np.array([0, len(text)])
    (parse,) = parser.parse(data, bounds)
    entries = parser.entries(parse, parser.surroundings(data), bounds, np.array([0]))
    seen, total_runs = [], 0
    for distance, order, run_bounds in parser.suffix_order(entries):
        starts = (entries["trigger"][order] - distance).tolist()
        suffixes = [text[start : start + 24] for start in starts]
        assert suffixes == sorted(suffixes)
        assert [suffixes[run_start] for run_start in run_bounds[:-1]] == sorted(
            set(suffixes)
        )
        seen, total_runs = seen + starts, total_runs + len(run_bounds) - 1
    assert sorted(seen) == list(range(len(text) - 23))
    assert total_runs == len({text[start : start + 24] for start in seen})


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(random.Random(5), 60).replace("é", "e")[:160]
    result = collect_dedup_results(
        remove_repeats(documents(spark, [(1, text[:80]), (2, text[80:]), (3, text)]))
    )
    assert result[3] == ([], text.encode())


def test_preserves_multibyte_characters_and_passthrough_columns(spark):
    # The two characters before the passage share their last UTF-8 byte, and the two after it share their first.
    passage = prose(random.Random(6), 40)
    docs = documents(spark, [(1, f"é{passage}é"), (2, f"©{passage}ü")])
    result = remove_repeats(docs, whole_characters=True, carry=col("doc_id") * 10)
    assert_same_rows(
        result.select(col("kept").cast("string"), "carried"),
        [(f"é{passage}é", 10), ("©ü", 20)],
    )
    assert collect_dedup_results(remove_repeats(docs))[2][1] == b"\xc2\xbc"


def test_handles_null_and_duplicate_ids(spark):
    text = "y" + prose(random.Random(7), 40)
    rows = [(None, text), (5, text), (5, text), (5, "a"), (6, text)]
    assert collect_dedup_results(
        remove_repeats(documents(spark, rows))
    ) == reference_substring_dedup({5: text, 6: text}, 100)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_reports_dedup_stats_and_checksum(spark, medium_dir):
    texts = load_texts(medium_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in reference_substring_dedup(
            texts, 100
        ).items()
    ]
    assert_same_rows(repeated_passages(spark, medium_dir), expected)
