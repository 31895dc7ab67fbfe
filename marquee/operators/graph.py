"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b.  Returns (id, component) for every id in them: the smallest id it can reach.

    Two steps take turns until nothing changes: every id links its larger neighbours to its smallest one, then
    its smaller neighbours.  Both keep ids connected, and all end up linked to the smallest of
    their component, after a number of turns that grows with the logarithm of the longest chain.  Only the smallest
    neighbour of an id is ever looked up, so ids with very many links do not fill a task.
    """
    checkpoint_root(links.sparkSession)
    loops = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("least"))
        larger = both.filter("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        )
        edges = smaller.select("e.*").filter("high != low").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return loops.join(edges.select(F.col("high").alias("id"), "low"), "id", "left").select("id", F.coalesce("low", "id").alias("component"))
