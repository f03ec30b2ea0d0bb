"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the
    smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both are
    minimum aggregations and joins, so a node with very many neighbours is
    pre-aggregated and its join can be split.  Loops, repeated edges and an
    empty table are fine.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = (both.join(lowest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a").where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
                       "edges")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
