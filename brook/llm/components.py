"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.storage import stored


def _least(pairs: DataFrame) -> DataFrame:
    """For each node ``a``, its neighbours ``b`` and ``m``, the least of it and them."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return pairs.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Least node reachable (``component``) for each ``node`` that isn't itself the least of its component.

    ``links`` has two long columns. Alternating large and small stars: every round hangs neighbours
    on the least node known to them, until every component is one star. A node with many links is
    pre-aggregated and joined, so no task holds all of them.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least(large).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
