"""Connected components of links, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links``; a component is named by its smallest node.

    ``links`` has two columns of one orderable type.  Rows with a null end are
    ignored.  Each pass hangs a node's larger neighbours on its smallest one,
    then every node on the smallest node it hangs on, until nothing changes.
    The number of passes grows with the logarithm of a component's size.  Hot
    nodes are aggregated before the shuffle, and their joins can be split.
    """
    first, second = links.columns
    edges = links.where(F.col(first) != F.col(second)).select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
    edges = stored(edges.distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)))
    nodes = edges.select("component").distinct().select(F.col("component").alias("node"), "component")
    return edges.unionByName(nodes)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = ends.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = ends.where("component > node").join(lowest, "node")
    return larger.select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = edges.join(lowest, "node").where("component > low").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return moved.unionByName(lowest.withColumnRenamed("low", "component")).distinct()
