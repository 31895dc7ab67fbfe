"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """All ordered pairs of the rows of ``df``, self-pairs included: (left_key, right_key, left_value,
    right_value).  The result has the square of its rows, so ``df`` should be an aggregate."""
    left = df.select(F.col(key).alias("left_key"), F.col(value).alias("left_value"))
    right = df.select(F.col(key).alias("right_key"), F.col(value).alias("right_value"))
    return left.crossJoin(right).select("left_key", "right_key", "left_value", "right_value")
