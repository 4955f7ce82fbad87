"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes but the roots.

    ``links`` has columns ``a`` and ``b``.  Each round hangs a node's neighbours
    on the smallest of them, first the larger ones, then the smaller ones, so
    that chains shorten fast.  No neighbour list is ever gathered in one place.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = materialize(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.union(least.select("a", F.col("least").alias("b"))).distinct())
