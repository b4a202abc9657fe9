"""Connected components of an edge table, by alternating large-star and small-star rounds.

Each round is a few shuffles over the edge table; the number of rounds grows
with the logarithm of the component size, not with the chain length, and the
loop stops when every component is a star around its least node.  Lineage is cut every round by
writing the edges to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.sources.tables import cut_lineage, remove_scratch


def _both_ways(e: DataFrame) -> DataFrame:
    ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return e.select(F.inline(ways))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour; ``u`` is the larger end of each new edge."""
    s = _both_ways(e)
    m = s.groupBy("u").agg(F.min("v").alias("m"))
    return s.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours (``v`` of its edges) to the least of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    links = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return e.join(m, "u").select(F.inline(links)).where(F.col("u") != F.col("v")).distinct()


def _all_stars(e: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, which has none itself: then that node is its component's least."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = e.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.coalesce(F.max(F.col("up") + F.col("down")), F.lit(0))).first()[0] <= 1


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` (the lowest node id of its component) for every node on some edge.

    ``edges`` has ``id1`` and ``id2`` of any orderable type.  ``work_dir`` must
    be a new folder of this run; only the last round stays in it.
    """
    spark = edges.sparkSession
    e = edges.select(F.col("id1").alias("u"), F.col("id2").alias("v")).where(F.col("u") != F.col("v"))
    e = cut_lineage(e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), f"{work_dir}/round0")
    i = 0
    while not _all_stars(e):
        i += 1
        e = cut_lineage(_small_star(_large_star(e)), f"{work_dir}/round{i}")
        remove_scratch(spark, f"{work_dir}/round{i - 1}")
    return _both_ways(e).groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("node"), F.least("u", "v").alias("component"))
