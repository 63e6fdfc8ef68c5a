"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.workspace import MaterializeFn


def connected_components(edges: DataFrame, stage: MaterializeFn) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``other``) with a representative node of its ``component``.

    Each iteration contracts the graph by mapping every node to the node with the smallest hash among itself and its
    neighbours. A star converges in one iteration and any graph in about log n. High-degree nodes do not cause
    stragglers: their minimum is aggregated map-side, and skewed joins between materialized tables are split.
    """
    edges = stage(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(stage(_moves(edges, seed=len(mappings))))
        edges = stage(
            _deduplicate_edges(
                remap_nodes(
                    remap_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = remap_nodes(mappings.pop(), "component", components)
    return stage(components)


def remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    return (
        df.join(targets, column, "left")
        .withColumn(column, F.coalesce("target", column))
        .select(df.columns)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    salt = F.lit(seed)
    min_hash_node = F.when(
        F.xxhash64(salt, "node") < F.xxhash64(salt, "other"), F.col("node")
    ).otherwise(F.col("other"))
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(salt, "offer")).alias("component")
    )
