"""Connected components of a graph held as a table of links.

Two steps alternate until the links no longer change. The large step points
every neighbour greater than a node at the smallest neighbour the node knows;
the small step does the same for the node and its smaller neighbours. Each
pair of steps shortens every chain by a constant factor, so the number of
rounds grows with the logarithm of the longest chain, and the result is one
link from every node to the smallest node of its component. Both steps are a
``min`` per node (combined before the shuffle) and a join, so a node with a
third of all links is never gathered in one task. Links are written to the
shared checkpoint folder every round, which keeps the lineage short and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmstrail.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("low", "high")).toDF("node", "other")


def _large_step(links: DataFrame) -> DataFrame:
    both = _both_ways(links)
    smallest = both.groupBy("node").agg(F.min("other").alias("seen"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "seen").alias("low"))
        .distinct()
    )


def _small_step(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("seen"))
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("seen").alias("low"))
    return moved.where(F.col("high") != F.col("low")).union(smallest).toDF("high", "low").distinct()


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges`` that is linked to another.

    ``left`` and ``right`` hold node ids of one orderable type; ``component``
    is the smallest id reachable. Links from a node to itself and links with a
    null end are ignored.
    """
    links = materialize(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    before = _fingerprint(links)
    while before[0]:
        links = materialize(_small_step(_large_step(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select("low").distinct()
    return links.toDF("node", "component").union(roots.select("low", "low"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, cluster_id, size) of left nodes linked through shared right values.

    ``cluster_id`` is the smallest left id of the component and ``size`` its
    number of left nodes. Every left node is linked to the smallest left node
    of each of its right values, so a right value shared by n nodes gives n
    links, not n squared.
    """
    edges = materialize(
        edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(), "edges"
    )
    hubs = edges.groupBy(right).agg(F.min(left).alias("_hub"))
    linked = connected_components(edges.join(hubs, right), left, "_hub")
    nodes = edges.select(left).distinct()
    labels = nodes.join(linked, nodes[left] == linked["node"], "left").select(
        left, F.coalesce("component", left).alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select(left, "cluster_id", "size")
