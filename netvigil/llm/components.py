"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netvigil.sources.tables import materialize


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node without any."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))))
    ends = ends.select("col.node", "col.up").groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return ends.where("up > 1 or (up > 0 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Alternates large-star and small-star steps: every node hands its neighbours
    over to the smallest identifier it knows, until each component is a star
    around its smallest node.  The number of rounds grows with the logarithm of
    the number of nodes.  Edges stay distributed and are written after every
    round, so a lost executor costs one round at most.  Returns node, component;
    nodes without a link to another node are absent.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = materialize(edges, "links")
    while not _is_settled(edges):
        # large star: larger neighbours of u go to the smallest node near u, which may have very many
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        # small star: u and its smaller neighbours go to the smallest of them
        near = large.withColumn("least", F.min("v").over(Window.partitionBy("u")))
        small = near.select(F.inline(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))))
        edges = materialize(small.where("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
