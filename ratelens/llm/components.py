"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.checkpoints import checkpoint


def _toward_least(pairs: DataFrame) -> DataFrame:
    """``a``, ``b`` and the least id among ``a`` and all its ``b``. Minima are taken before anything is shuffled."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least id that links lead to, for every id in the links ``a`` and ``b``.

    Each round points an id's greater neighbours, then its lesser ones, at the least of them, so chains
    shorten by half or more. It ends when a round changes nothing. Links of an id with itself or null are left out.
    """
    links = checkpoint(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        greater = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lesser = _toward_least(greater)
        links = checkpoint(lesser.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                           .select("e.a", "e.b").where("a != b").distinct())
