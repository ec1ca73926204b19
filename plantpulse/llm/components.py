"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantpulse.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` of every node that links ``(a, b)`` join to a smaller one.

    The root is the component's smallest id and has no row itself. Each round
    links a node's larger neighbours, then its smaller ones, to the smallest
    node among them, until every component is a star. Only minima are
    gathered by node, so a node with very many links is no burden. The tables
    of each round are written out.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                  .distinct(), "component-links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("id")))
        lowest = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("low"))
        edges = (both.where("root > id").join(lowest, "id")
                 .select(F.col("root").alias("id"), F.col("low").alias("root")).distinct())
        lowest = edges.groupBy("id").agg(F.min("root").alias("low"))
        edges = saved(edges.join(lowest, "id").select(
            F.explode(F.array(F.struct("id", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("id"), F.col("low").alias("root")))).alias("e"))
            .select("e.*").where("id <> root").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
