"""Synthetic text generators and naive reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df
from wardlake.definitions import build_sql_definition

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "node size shard chunk tile score kept count piece start end length group place weight rank copy row host"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 漢字 🙂   é  x\x00y",
    "<|endoftext|> it's 1,234.5!\n\n",
]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = prose(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("x") for name in _CONFLICTING_COLUMNS.split()})
    )


def load_texts(data_dir: str) -> dict[int, str]:
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Find near-duplicate clusters by brute-force pairwise Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    ]


def reference_substring_dedup(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, by tracking every substring of length ``min_bytes``."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    actual = result.toArrow()
    expected = connection.sql(build_sql_definition(name)).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
