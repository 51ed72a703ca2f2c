"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.rows import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Every (node, other) pair with the least node met around ``node``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least node around it."""
    both = links.union(links.select("other", "node"))
    near = _to_least(both).where("other > node")
    return near.select(F.col("other").alias("node"),
                       F.least("node", "least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and itself, to the least of them."""
    near = _to_least(links)
    return (near.select(F.explode(F.array(
                F.struct("node", F.col("least").alias("other")),
                F.struct(F.col("other").alias("node"),
                         F.col("least").alias("other")))).alias("l"))
            .select("l.*").where("node != other").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that ``links`` (columns a and b)
    ties to another; the root is the least node of the component.

    Alternates the large-star and small-star steps, each linear in the number
    of links, until every node hangs on its root.  Only two totals reach the
    driver in each round.  Links from a node to itself or to null are ignored.
    """
    now = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    ).distinct(), "links")
    seen = None
    while True:
        total = now.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if total == seen:
            return now.withColumnRenamed("other", "root")
        seen = total
        now = stored(_small_star(_large_star(now)), "links")
