"""Connected components of a graph held as a Spark table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.texts import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``u`` as (_u, m)."""
    return edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); the smallest node names it.

    Alternates two steps until the edges no longer change. The large step ties
    the larger neighbours of a node to the smallest node around it, the small
    step ties its smaller neighbours to the smallest. Every step is a grouped
    minimum (combined before the shuffle) and a join that Spark can split where
    a node has many edges. Each round is written to the shared folder.
    """
    edges = stored(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = _smallest(both).select("_u", F.least("m", "_u").alias("m"))
        large = both.join(near, F.col("u") == F.col("_u")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        small = large.join(_smallest(large), F.col("u") == F.col("_u")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").where("u > v").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
        before = now
