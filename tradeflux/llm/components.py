"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflux.session import checkpoint_root


def _largest_to_least(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least node that it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    ties = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return ties.union(least).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, numbers): the least node that it is tied to.

    Stars grow around the least nodes, in a number of steps that rises with the logarithm
    of the longest chain. Each step's table goes to a reliable checkpoint.
    """
    checkpoint_root(links.sparkSession)
    links, before = links.select("a", "b").where("a <> b").distinct(), None
    while True:
        links = _smaller_to_least(_largest_to_least(links)).checkpoint(eager=True)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
