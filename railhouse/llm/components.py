"""Connected components of very large sets of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.storage import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b, each once."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each end of a link in (a, b): node, and root, the smallest node that a chain of links leads to.

    Turns by turns, every node hands its larger and then its smaller neighbours
    to the smallest one that it knows. Chains shrink at each turn to a fraction
    of their length, so even long ones take few turns.
    """
    links = saved(_to_least(links))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = _to_least(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = saved(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = saved(_to_least(smaller))
        after = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = after
