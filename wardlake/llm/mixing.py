"""Mix data sources to target weights by sampling whole documents up to each source's budget.

Each source is repeated for as many full epochs as its target allows. Filling the remainder is a subset-sum problem,
solved as a bounded knapsack over the histogram of document lengths, so the problem size barely grows with the corpus.
The solution gives a quota for each length, and a seeded ordering selects the documents that fill it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlake.functions.columns import ColumnOrName, as_column, coalesce_zero, sum_where
from wardlake.llm.arrays import flatten_bytes, is_space
from wardlake.llm.frames import Columns, map_groups, text_chunk_slices
from wardlake.operators.joins import salted_join
from wardlake.operators.ordered import sort_within_keys, row_number
from wardlake.sources.scratch import Materialized, snapshot
from wardlake.sources.shipping import ship_library


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    size: ColumnOrName | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    exact_budget: int = 1 << 18,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id, size, source_size, target, taken, source, copies``.

    The total budget is ``budget_share`` times the corpus size, split across sources by ``weights``. Weights are either
    a mapping by source name (missing sources get 0) or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. ``taken`` is ``size`` times ``copies``, and sums to the source's rounded ``target`` whenever the document
    lengths allow. If the remainder after full epochs exceeds ``exact_budget``, the excess is first sampled
    proportionally from all lengths.

    ``size`` defaults to the number of words split on ASCII whitespace; pass a column such as a token count to override
    it. Null texts and null or negative sizes count as 0, and those documents are only included in full epochs. A null
    source is treated as a regular source. Every row counts as a document, even with a null or duplicate id. The result
    is deterministic, other columns are ignored, and empty input produces empty output.
    """
    ship_library(docs.sparkSession)
    size = (
        arrow_udf(_count_words, "long")(docs[text_col].cast("string"))
        if size is None
        else as_column(size)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(docs[source_col].cast("string").alias("name")).alias("origin")
    doc_sizes = docs.select(
        docs[id_col].alias("doc_id"),
        source_key,
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = snapshot(doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed))))

    length_counts = doc_sizes.rows.groupBy("origin", "size").count()
    sources = snapshot(
        doc_sizes.rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    sources = snapshot(
        _assign_source_weights(sources, weights),
        total=coalesce_zero(F.sum("source_size")),
    )
    targets = _compute_source_targets(sources, budget_share, max_epochs)
    # Groups stay small even under skew: a source with n words has fewer than sqrt(2n) distinct lengths.
    knapsack_inputs = salted_join(
        length_counts, targets, ["origin"], spread_by=["size"]
    )
    schema = "origin struct<name: string>, size long, source_size long, target double, epochs long, quota long"
    quotas = snapshot(
        map_groups(
            knapsack_inputs,
            "origin",
            partial(_compute_source_quotas, seed, exact_budget),
            schema,
        )
    )

    ranked = (
        sort_within_keys(doc_sizes, ["origin", "size"], ["lot", "doc_id"])
        .scan(rank=row_number())
        .rows
    )
    copies = col("epochs") + (col("rank") <= col("quota")).cast("long")
    return salted_join(ranked, quotas, ["origin", "size"], spread_by=["lot"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        col("origin.name").alias("source"),
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repeat each row of ``docs`` according to ``copies`` in the plan. Document ids must be unique."""
    # Explode after the join so that each text is shuffled only once.
    rows = docs.select(docs[id_col].alias("doc_id"), struct("*").alias("row"))
    selected = rows.join(plan.where("copies > 0").select("doc_id", "copies"), "doc_id")
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int, exact_budget: int
) -> np.ndarray:
    """Return a document quota per size, capped by ``counts``, so that the total size is closest to ``budget``."""
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes))
    quotas = np.zeros(len(sizes), np.int64)
    total_size = int(sizes @ counts)
    bulk_budget = max(budget - exact_budget, 0)
    cumulative_size = 0
    allocated = 0
    # Allocate the bulk budget proportionally across lengths, carrying the rounding error forward.
    for idx in order.tolist():
        size, count = int(sizes[idx]), int(counts[idx])
        cumulative_size += size * count
        deficit = cumulative_size * bulk_budget // total_size - allocated
        quotas[idx] = quota = max(
            0,
            min(
                count, (deficit + size // 2) // size, (bulk_budget - allocated) // size
            ),
        )
        allocated += quota * size
    quotas[order] += bounded_knapsack(
        sizes[order], (counts - quotas)[order], budget - allocated
    )
    return quotas


def bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, target: int) -> np.ndarray:
    """Return the quotas whose total size is closest to ``target``, preferring the lower total on ties.

    Sizes must be positive. Each count is split into bundles of 1, 2, 4, ... documents (binary decomposition), which
    can form any quota. The DP table records the bundle that first reached each sum. It ends at twice the target,
    because from there on a sum is no closer than selecting nothing.
    """
    reachable = np.zeros(2 * target + 1, bool)
    backpointers = np.zeros(2 * target + 1, np.int32)
    reachable[0] = True
    bundles: list[tuple[int, int]] = []
    for idx, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        remaining_docs = min(count, 2 * target // size)
        num_docs = 1
        while remaining_docs and not reachable[target]:
            num_docs = min(num_docs, remaining_docs)
            weight = num_docs * size
            new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((idx, num_docs))
            remaining_docs = remaining_docs - num_docs
            num_docs = 2 * num_docs

    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(sizes), np.int64)
    remaining_sum = sums[np.abs(sums - target).argmin()]
    while remaining_sum:
        idx, num_docs = bundles[backpointers[remaining_sum]]
        quotas[idx] += num_docs
        remaining_sum -= num_docs * sizes[idx]
    return quotas


def _count_words(texts: pa.Array) -> pa.Array:
    counts = []
    for batch_slice in text_chunk_slices(texts):
        data, offsets = flatten_bytes(texts[batch_slice])
        space_mask = is_space(data)
        after_boundary = np.concatenate([[True], space_mask])
        after_boundary[offsets] = True
        counts.append(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(after_boundary[:-1] > space_mask), offsets
                )
            )
        )
    return pa.array(np.concatenate(counts))


def _assign_source_weights(
    sources: Materialized, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = col("origin.name")
    if isinstance(weights, Mapping):
        cases = (
            when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.rows.withColumn("weight", coalesce(*cases, lit(0.0)))
    with_sort_keys = sources.derive(
        sources.rows.withColumns(
            {"corpus": lit(0), "unnamed": name.isNull(), "name": name}
        )
    )
    numbered = (
        sort_within_keys(with_sort_keys, ["corpus"], ["unnamed", "name"])
        .scan(number=row_number())
        .rows
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "origin",
        "source_size",
        lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def _compute_source_targets(
    sources: Materialized, budget_share: float, max_epochs: float
) -> Materialized:
    """Compute targets by water-filling: raise the budget per unit of weight until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    budget = budget_share * sources.metrics["total"]
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_size, uncapped_weight = sources.rows.agg(
            sum_where(is_capped, "source_size"), sum_where(~is_capped, weight)
        ).first()
        next_level = (
            (budget - capped_size * max_epochs) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.derive(
                sources.rows.withColumn("target", least(weight * level, cap)).drop(
                    "weight"
                )
            )
        level = next_level


def _compute_source_quotas(seed: int, exact_budget: int, lengths: pa.Table) -> Columns:
    lengths = lengths.sort_by("size")
    target = round(lengths["target"][0].as_py())
    source_size = lengths["source_size"][0].as_py()
    epochs, remainder = divmod(target, source_size or 1)
    quotas = fit_budget(
        lengths["size"].to_numpy(),
        lengths["count"].to_numpy(),
        remainder,
        seed,
        exact_budget,
    )
    return {
        **dict(zip(lengths.column_names, lengths.columns)),
        "epochs": np.full(len(quotas), epochs),
        "quota": quotas,
    }
