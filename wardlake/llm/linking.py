"""Build connected components from a similarity predicate without materializing all pairs in a group."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.llm.arrays import union_components, run_offsets, to_single_array
from wardlake.llm.frames import (
    Columns,
    map_groups,
    one_to_a_task,
    hash_partition_id,
    num_partitions_for,
)
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup, salted_join
from wardlake.session import shuffle_partitions
from wardlake.sources.scratch import Materialized, snapshot

# Takes the payloads of a tile's nodes and each node's root (the first known index in its component), and returns the
# updated roots after linking.
Linker = Callable[[pa.Array, np.ndarray], np.ndarray]

_MIN_BLOCK_SIZE = 32


def min_label_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> Materialized:
    """Return ``node, component`` for every node in ``links``, labeling each component with its smallest node id.

    Each task first reduces its partition of the edges to star graphs. Global passes then merge the partitions.
    """
    edges = snapshot(links.toDF("a", "b"))
    num_partitions = num_partitions_for(edges.count, links_per_task)
    partitioned_df = edges.rows.withColumn(
        "part", hash_partition_id(num_partitions, "a", "b")
    )
    star_edges = snapshot(
        map_groups(
            partitioned_df, "part", _local_components, "node long, component long"
        )
    )
    if num_partitions == 1:
        return star_edges
    labels = connected_components(star_edges.rows.toDF("a", "b"))
    min_labels = labels.derive(
        labels.rows.groupBy("component").agg(F.min("node").alias("name"))
    )
    labeled_df = salted_join(labels.rows, min_labels, ["component"], spread_by=["node"])
    return snapshot(labeled_df.selectExpr("node", "name AS component"))


def _local_components(links: pa.Table) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return {
        "node": nodes,
        "component": nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ],
    }


def link_within_groups(
    members_df: DataFrame, payloads_df: DataFrame, linker: Linker, block_weight: int
) -> Materialized:
    """Return the connected components that would result from applying ``linker`` to all node pairs in each group.

    ``members_df`` has columns ``group, node, weight`` and should be cheap to rescan; ``payloads_df`` has
    ``node, payload``. Each group is split into blocks of up to ``block_weight``. The first pass links each block
    independently, together with the group's smallest node, which resolves any number of near-duplicates in linear
    time. Only residual nodes, those left outside their group's largest component, are then compared against all blocks
    of the group. Isolated nodes are omitted from the result.
    """
    # Smaller blocks add no cost in the first pass, so they need not exceed one task's share of the work.
    weight_per_task = num_partitions_for(
        members_df.agg(F.sum("weight")).first()[0],
        shuffle_partitions(members_df.sparkSession),
    )
    first_pass_weight = min(block_weight, max(weight_per_task // 2, _MIN_BLOCK_SIZE))
    group_stats_df = members_df.groupBy("group").agg(
        count("*").alias("nodes"),
        F.min("node").alias("anchor"),
        ceil(F.sum("weight") / first_pass_weight).alias("blocks"),
    )
    groups = snapshot(
        group_stats_df.where("nodes > 1"), divided=count_if(col("blocks") > 1)
    )
    enriched_df = salted_join(members_df, groups, ["group"], spread_by=["node"])

    num_blocks = col("blocks")
    all_blocks = sequence(lit(0), num_blocks - 1)
    own_block = array(hash_partition_id(num_blocks, "node"))
    assignments_df = enriched_df.withColumn(
        "tile", explode(when(expr("node = anchor"), all_blocks).otherwise(own_block))
    )
    assignments_df = assignments_df.withColumn("component", col("node"))
    components = min_label_components(
        _link_block_pairs(assignments_df, payloads_df, linker, block_weight)
    )
    if not groups.metrics["divided"]:
        return components

    multi_block_df = lookup(
        enriched_df.where(num_blocks > 1), components, ["node"], "left"
    )
    assignments_df = _assign_block_pairs(
        multi_block_df.withColumn("component", coalesce("component", "node")),
        block_weight,
    )
    if assignments_df is None:
        return components
    return min_label_components(
        components.rows.union(
            _link_block_pairs(assignments_df, payloads_df, linker, block_weight)
        )
    )


def _assign_block_pairs(members_df: DataFrame, block_weight: int) -> DataFrame | None:
    """Replicate members across the tiles that pair a block of residual nodes with another block.

    Return None if there are no residual nodes.
    """
    component_weights_df = members_df.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout_df = component_weights_df.groupBy("group").agg(
        max_by("component", struct("weight", "component")).alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    unresolved_groups = snapshot(layout_df.where("stray_blocks > 0"))
    if not unresolved_groups.count:
        return None
    residual_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    is_residual = col("component") != col("main")
    return (
        salted_join(members_df, unresolved_groups, ["group"], spread_by=["node"])
        .withColumn(
            "block",
            when(is_residual, hash_partition_id(residual_blocks, "node")).otherwise(
                residual_blocks + hash_partition_id(main_blocks, "node")
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    when(is_residual, residual_blocks + main_blocks).otherwise(
                        residual_blocks
                    )
                    - 1,
                )
            ),
        )
        .where("block != partner")
        .withColumn("tile", sort_array(array("block", "partner")))
    )


def _link_block_pairs(
    assignments_df: DataFrame, payloads_df: DataFrame, linker: Linker, block_weight: int
) -> DataFrame:
    """Return a spanning forest for each tile. Most tiles are tiny, so they are sent to Python in batches (packs)."""
    tiles_df = assignments_df.select(
        xxhash64("group", "tile").alias("tile"), "node", "component", "weight"
    )
    materialized = snapshot(tiles_df, weight=F.sum("weight"))
    num_packs = max(
        shuffle_partitions(assignments_df.sparkSession),
        num_partitions_for(materialized.metrics["weight"], 2 * block_weight),
    )
    joined_df = lookup(payloads_df, materialized, ["node"]).withColumn(
        "pack", hash_partition_id(num_packs, "tile")
    )
    # Duplicates compress to almost nothing, so Spark must not size these tasks by bytes.
    partitioned_df = one_to_a_task(joined_df, "pack", num_packs)
    return map_groups(
        partitioned_df, "pack", partial(_link_batch, linker), "a long, b long"
    ).distinct()


def _link_batch(linker: Linker, pack: pa.Table) -> Columns:
    pack = pack.sort_by(
        [("tile", "ascending"), ("component", "ascending"), ("node", "ascending")]
    )
    tiles = pack["tile"].to_numpy()
    nodes = pack["node"].to_numpy()
    payloads = to_single_array(pack["payload"])
    component_offsets = run_offsets(tiles, pack["component"].to_numpy())
    initial_roots = np.repeat(component_offsets[:-1], np.diff(component_offsets))
    roots = initial_roots.copy()
    for start, end in pairwise(run_offsets(tiles).tolist()):
        if initial_roots[end - 1] > start:
            roots[start:end] = start + linker(
                payloads[start:end], initial_roots[start:end] - start
            )
    is_merged_root = (roots != initial_roots) & (
        initial_roots == np.arange(len(initial_roots))
    )
    return {"a": nodes[is_merged_root], "b": nodes[roots[is_merged_root]]}
