"""Verify MinHash collisions and cluster similar sets without materializing every candidate pair.

A node represents one distinct shingle set, so exact duplicates add no cost. The smallest node with a given key is
that key's pivot, and all nodes under a pivot's keys form its neighbourhood (the ``crowd`` column). Any two colliding
nodes therefore share a neighbourhood, and a node is shuffled once per pivot instead of once per key or pair.

1. Split each neighbourhood into bounded-size blocks that all include the pivot. A task compares the full sets in a
   block and emits at most one edge per node. Large neighbourhoods overlap heavily, so each node is assigned to only
   a few of them. In linear time, this resolves every single-block neighbourhood and every larger one whose nodes
   end up in one component.
2. In unresolved neighbourhoods, prune nodes with too many unique shingles. Compare the remaining outliers (nodes
   outside the main component) against every block, so that no candidate pair is left unresolved. The cost is
   outlier blocks times member blocks, which is high only for huge neighbourhoods just below the threshold.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.components import connected_components, remap_nodes
from cellmeter.llm.corpus import map_batches
from cellmeter.llm.kernels.ragged import counts_to_offsets, from_lists
from cellmeter.llm.kernels.shingles import ShingleSets
from cellmeter.llm.key_filter import BloomFilter, build_bloom_filter
from cellmeter.llm.loners import prune_unmatchable_sets
from cellmeter.workspace import MaterializeFn

# Upper bounds on the average number of nodes and shingles per block.
BLOCK_NODES = 128
BLOCK_SHINGLES = 1 << 17

# Number of large neighbourhoods a node is assigned to in step 1. Step 2 does not rely on this limit.
LARGE_NODE_SLOTS = 3

# Blocks in step 2 are larger by this factor, since each is replicated to many tasks.
OUTLIER_BLOCK_FACTOR = 4

ShingleSetLoader = Callable[[BloomFilter], DataFrame]


def cluster_by_similarity(
    keys: DataFrame, load_sets: ShingleSetLoader, threshold: float, store: MaterializeFn
) -> DataFrame:
    """Return the ``component`` of each ``node`` whose Jaccard similarity with another is at least ``threshold``.

    ``keys`` has a row of ``key``, ``node`` and set ``size`` for each key of a node. ``load_sets`` returns ``node``
    and ``shingles`` for at least the nodes that pass a Bloom filter. Both may contain duplicate rows.
    """
    threshold = Fraction(threshold).limit_denominator(10**6)
    members = store(_build_neighbourhoods(keys, store))
    block_counts = store(
        members.groupBy("crowd").agg(_required_block_count("share").alias("blocks"))
    )
    members = store(members.join(block_counts, "crowd"))
    components = connected_components(
        _find_similarity_edges(
            _assign_initial_cells(members),
            _load_shingle_sets(members, load_sets),
            threshold,
        ),
        store,
    )

    unresolved = store(
        _find_unresolved_nodes(members.where(F.col("blocks") > 1), components, store)
    )
    if unresolved.isEmpty():
        return components
    # Avoid a semi join here: Spark would push it below the deduplication of the sets.
    unresolved_sets = store(
        _load_shingle_sets(unresolved, load_sets).join(
            unresolved.select("node").distinct(), "node"
        )
    )
    candidates = store(
        unresolved.join(prune_unmatchable_sets(unresolved_sets, threshold), "node")
    )
    edges = _find_similarity_edges(
        _stray_seats(candidates, store), unresolved_sets, threshold
    )
    merged = connected_components(
        remap_nodes(remap_nodes(edges, "node", components), "other", components), store
    )
    return store(
        remap_nodes(components, "component", merged).unionByName(
            merged.join(components, "node", "left_anti")
        )
    )


def _load_shingle_sets(nodes: DataFrame, load_sets: ShingleSetLoader) -> DataFrame:
    return load_sets(build_bloom_filter(nodes.select("node"))).dropDuplicates(["node"])


def _build_neighbourhoods(keys: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return one row per ``node`` and pivot (``crowd``), with the fraction of a block the node uses (``share``)."""
    node_ranges = keys.groupBy("key").agg(
        F.min("node").alias("crowd"), F.max("node").alias("last")
    )
    pivots = store(node_ranges.where(F.col("crowd") != F.col("last")).drop("last"))
    share = F.least(
        F.lit(1.0), F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_NODES))
    )
    return (
        keys.join(pivots, "key")
        .select("crowd", "node", share.alias("share"))
        .distinct()
    )


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Assign ``cells`` within each neighbourhood: every block for the pivot, and one block for any other node."""
    is_pivot = F.col("node") == F.col("crowd")
    is_large = F.col("blocks") > 1
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("blocks"), "crowd")
    )
    cells = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    assigned = members.withColumn("rank", rank).where(
        is_pivot | ~is_large | (F.col("rank") <= LARGE_NODE_SLOTS)
    )
    return assigned.select("crowd", "node", cells.alias("cells"))


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Return the nodes of neighbourhoods that span multiple components, flagging outliers as ``stray``.

    Neighbourhoods with the same main component overlap heavily, so they are merged into one ``crowd``.
    """
    members = store(
        remap_nodes(
            members.withColumn("component", F.col("node")), "component", components
        )
    )
    main_components = (
        members.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    is_outlier = F.col("component") != F.col("main")
    unresolved = members.join(store(main_components), "crowd")
    return unresolved.select(
        F.col("main").alias("crowd"), "node", "share", is_outlier.alias("stray")
    ).distinct()


def _stray_seats(unsettled: DataFrame, store: MaterializeFn) -> DataFrame:
    """Assign nodes to cells in a grid with one column per neighbourhood block and one row per outlier block."""
    share = F.col("share") / OUTLIER_BLOCK_FACTOR
    grids = unsettled.groupBy("crowd").agg(
        _required_block_count(share).alias("columns"),
        _required_block_count(F.when(F.col("stray"), share)).alias("rows"),
    )
    column_cells = F.transform(
        _all_block_ids("rows"),
        lambda row: row * F.col("columns") + _hash_block_id("columns"),
    )
    row_cells = F.transform(
        _all_block_ids("columns"),
        lambda column: _hash_block_id("rows") * F.col("columns") + column,
    )
    cells = F.when(F.col("stray"), F.array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    grids_with_outliers = store(grids.where(F.col("rows") > 0))
    return unsettled.join(grids_with_outliers, "crowd").select(
        "crowd", "node", cells.alias("cells")
    )


def _find_similarity_edges(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``node``, ``other``) edges that span the clusters of similar sets in each cell."""

    def compute_spanning_edges(batch: pa.RecordBatch) -> dict:
        nodes, shingles = batch["sets"].flatten().flatten()
        nodes, (shingles, bounds) = nodes.to_numpy(), from_lists(shingles)
        roots = np.empty_like(nodes)
        for start, end in pairwise(
            counts_to_offsets(batch["sets"].value_lengths().to_numpy())
        ):
            cell_sets = ShingleSets(
                shingles[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            roots[start:end] = nodes[start + cell_sets.leaders(threshold)]
        return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

    cell_members = assignments.join(shingle_sets, "node").withColumn(
        "cell", F.explode("cells")
    )
    cells = (
        cell_members.select("crowd", "cell", "node", "shingles")
        .repartition("crowd", "cell")
        .groupBy("crowd", "cell")
    )
    sets_by_cell = cells.agg(F.collect_list(F.struct("node", "shingles")).alias("sets"))
    return map_batches(
        sets_by_cell.select("sets"), compute_spanning_edges, "node long, other long"
    )


def _required_block_count(share: Column | str) -> Column:
    return F.ceil(F.sum(share))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(
        F.xxhash64("crowd", "node", F.lit(block_count_col)), F.col(block_count_col)
    )
