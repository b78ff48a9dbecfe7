"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hook neighbours onto the smallest node around ``a``: its larger ones, or the others."""
    if larger:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy(F.col("a").alias("c")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
    hooked = links.join(least, links.a == least.c)
    if larger:
        hooked = hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hooked = hooked.select("b", "least").union(least.select(F.col("c"), "least")).toDF("a", "b")
    return hooked.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for the nodes of ``links`` (a, b) beyond the smallest of each part.

    ``component`` is the smallest node that can be reached. Nodes missing from the result are
    their own component. Every step is a join and an aggregation, and their number grows with
    the logarithm of the links. NULL ends, loops and repeated links don't matter.
    """
    now = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct())
    seen = None
    while True:
        now = cut_lineage(_star(_star(now, True), False))
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
