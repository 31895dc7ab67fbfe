"""Ranking operators: the top rank of every group, and a global top-k with a tie-breaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rank_per_group(df: DataFrame, group: Sequence[str], order: Column) -> DataFrame:
    """Rows whose ``order`` ranks first within their group, ties all kept (``dense_rank() = 1``).

    Spark plans the rank filter with a partial ``WindowGroupLimit`` before the shuffle, so each
    map task forwards only its own first-ranked rows and a large group never reaches one task
    whole.
    """
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as ``TakeOrderedAndProject``, k rows per task."""
    return df.orderBy(*order).limit(k)
