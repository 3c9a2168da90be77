"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for all nodes of ``edges`` (``a``, ``b``).

    Alternates two rewrites until nothing changes: every node first links its
    larger, then its smaller neighbours to the smallest one it knows.  Both
    are one aggregation and one join, so a node with very many neighbours is
    reduced before the shuffle, and a join on it can be split.  The number of
    rounds grows with the logarithm of the longest path.  Each round is
    written to the checkpoint folder.
    """
    links = materialize(_ordered(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    seen = None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _ordered(larger)
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionAll(nearest))
        links = materialize(_ordered(smaller))
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return links.toDF("a", "b").where("a > b").distinct()
