"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in
    ``links`` (a, b).

    Large-star and small-star steps by turns point each id to ever smaller
    neighbours until every component is a star around its smallest id. Minima
    are pre-aggregated, so a hub's links never meet in one task.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct().checkpoint()
    before = None
    while True:
        both = links.select(F.col("low").alias("id"), F.col("high").alias("other")).union(links.select("high", "low"))
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        large = both.join(least, "id").where("other > id").select(F.least("id", "least").alias("low"), F.col("other").alias("high"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select("least", F.explode(F.array("low", "high")).alias("high")).where("least < high")
        links = small.select(F.col("least").alias("low"), "high").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = now
