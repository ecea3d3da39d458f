"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import cut


def star(pairs: DataFrame, large: bool) -> DataFrame:
    """One step of the large-star or small-star operation: hangs each node's
    larger neighbours, or all smaller ones and the node, under the least
    neighbour.  The minima are pre-aggregated and written first, so that the
    join can split the rows of a node with very many links."""
    sided = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else pairs
    least = cut(sided.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    joined = sided.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return cut(moved.where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids),
    the component being its least node.

    Alternates large and small stars until nothing moves, which takes a number
    of rounds that grows with the logarithm of the longest chain."""
    a, b = links.columns
    pairs = cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(pairs)
    while now != before:
        pairs = star(star(pairs, large=True), large=False)
        before, now = now, mark(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(pairs.select("b", "b").distinct())
