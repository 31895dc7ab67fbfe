"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import sent_if_few, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b.  Returns (id, component) for every id in them, component being
    the smallest id reachable.  Each pass hangs every tree of the forest built so far under the smallest
    neighbouring root and halves the depths, so long chains need few passes.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    links = stored(both, "links")
    size = links.count()
    # The smallest neighbour, or the id itself, is everyone's first parent.
    parents = links.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    parents = stored(parents, "components")
    while True:
        label = parents.select(F.col("id").alias("b"), F.col("component").alias("near"))
        nearest = links.join(sent_if_few(label, size), "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = parents.join(sent_if_few(nearest, size), F.col("id") == F.col("a")).select("id", "component", "near")
        # A root takes the smallest label any of its members has found next door.
        roots = lower.groupBy("component").agg(F.min("near").alias("near"))
        roots = roots.select(F.col("component").alias("root"), F.least("root", "near").alias("root_to"))
        moved = lower.join(sent_if_few(roots, size), F.col("component") == F.col("root")).select(
            "id", F.least("root_to", "near").alias("to"), F.col("component").alias("was")
        )
        jump = moved.select(F.col("id").alias("at"), F.col("to").alias("further"))
        after = moved.join(sent_if_few(jump, size), F.col("to") == F.col("at")).select(
            "id", F.least("to", "further").alias("component"), (F.least("to", "further") < F.col("was")).alias("changed")
        )
        after = stored(after, "components")
        parents = after.select("id", "component")
        if after.filter("changed").isEmpty():
            return parents


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component), as ``connected_components`` returns them, after more ``links`` (a, b) were found.
    Only links between different groups are followed, as links of whole groups."""
    for end in ("a", "b"):
        own = groups.select(F.col("id").alias(end), "component")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = connected_components(links.filter("a <> b"))
    moved = merged.select(F.col("id").alias("component"), F.col("component").alias("to"))
    known = groups.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return stored(known.union(merged.join(groups, "id", "left_anti")), "groups")
