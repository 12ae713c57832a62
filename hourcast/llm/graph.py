"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for every node of ``links`` (``a``, ``b``) but the roots.

    Links are rewired until every one ends at a root (Kiveris et al., 2014):
    first each node's larger neighbours are tied to its smallest one, then its
    smaller ones are.  The number of passes grows with the logarithm of the
    longest path.  A pass keeps at most as many links as there were.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    links = cut_lineage(links.filter("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        rewired = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(rewired.unionByName(least.withColumnRenamed("low", "b")).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free sum of hashes, which change whenever the links do."""
    n, total = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return n, total
