"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Root of every linked node: ``node`` and ``component``, the smallest node reachable from it.

    A large-star step links each node's larger neighbours to its smallest neighbour; a small-star
    step does the same with the smaller ones. Both keep components whole, and the number of
    rounds grows with the logarithm of the longest chain. The loop ends when a round changes no
    link, at which point every node is linked to its root. Neighbour lists are never gathered:
    a step is a map-side combined minimum and a join, so a hub's links can spread over many
    tasks. Links with a NULL end and links of a node to itself are ignored. Each round is cut
    from the lineage of the one before by a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least(left, right), F.greatest(left, right)
    usable = F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    edges = links.where(usable).select(high.alias("big"), low.alias("small")).distinct().checkpoint()
    state = _digest(edges)
    while state[0]:
        ends = edges.select(F.col("small").alias("hub"), F.col("big").alias("other")).union(edges)
        hubs = ends.groupBy("hub").agg(F.min("other").alias("_least"))
        large = edges.join(hubs.withColumnRenamed("hub", "small"), "small").select(
            "big", F.least("small", "_least").alias("small")
        ).distinct()
        lowest = large.groupBy("big").agg(F.min("small").alias("_least"))
        joined = large.join(lowest, "big")
        edges = joined.select(
            F.when(F.col("small") == F.col("_least"), F.col("big")).otherwise(F.col("small")).alias("big"),
            F.col("_least").alias("small"),
        ).distinct().checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("small").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    """Number of links and an order-free hash of them, to see whether a round changed anything."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first()
    return row[0], row[1]


def bipartite_components(nodes: DataFrame, edges: DataFrame, node: str, other: str) -> DataFrame:
    """Label every ``node`` with the smallest ``node`` value in its connected component.

    ``edges`` links ``node`` to ``other`` values; two nodes are connected when a chain of shared
    ``other`` values joins them. Each node is linked to the smallest node of every ``other`` value
    it has, so a value shared by many nodes makes a star and not all pairs.
    Returns ``node``, ``component`` and ``component_size`` (nodes in the component).
    """
    pairs = edges.select(node, other).distinct()
    hubs = pairs.groupBy(other).agg(F.min(node).alias("_hub"))
    roots = connected_components(pairs.join(hubs, other), node, "_hub").withColumnRenamed("node", node)
    labels = nodes.select(node).distinct().join(roots, node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
