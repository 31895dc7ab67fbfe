"""Distribution operators: exact percentiles, summaries and sorted positions.

Exact percentiles use Spark's ``percentile`` aggregate, which keeps one count per distinct value
and merges partial maps across tasks.  Memory therefore grows with the number of distinct values
in a group, not with its row count, which suits bounded columns such as ages or film lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of positions one task emits when sorted positions are expanded from counts.
POSITIONS_PER_CHUNK = 1_000_000


def percent(numerator: Column, denominator: Column) -> Column:
    """100 × numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def percentile_grid(value: str, fractions: Sequence[float]) -> Column:
    """Aggregate: exact, linearly interpolated percentiles of ``value`` at ``fractions``."""
    return F.percentile(F.col(value), F.array(*[F.lit(float(f)) for f in fractions]))


def describe(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``value`` per group."""
    q = percentile_grid(value, [0.25, 0.5, 0.75])
    return (
        df.groupBy(*group)
        .agg(
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            q.alias("_q"),
            F.max(value).alias("max"),
        )
        .select(
            *group, "count", "mean", "std", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def sorted_positions(df: DataFrame, value: str) -> DataFrame:
    """Every non-null ``value`` with its 0-based position in ascending order, repeats kept.

    Equal values are interchangeable, so positions come from counts: values are counted, each
    distinct value gets the running total of the smaller ones as its offset (a distributed
    ordered scan, never one partition), and each value's positions are expanded in chunks of
    at most ``POSITIONS_PER_CHUNK`` spread over all tasks.
    """
    from marquee.operators.sequence import ordered_scan

    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    offsets = ordered_scan(counts, [], [value], weight="n").withColumnRenamed("offset", "start")
    chunk = F.lit(POSITIONS_PER_CHUNK)
    chunks = offsets.select(
        value,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / chunk))).alias("c"),
        "start",
        "n",
    ).select(
        value,
        (F.col("start") + F.col("c") * chunk).alias("lo"),
        F.least(F.col("start") + F.col("n"), F.col("start") + (F.col("c") + 1) * chunk).alias("hi"),
    )
    return chunks.repartition("lo").select(
        F.explode(F.sequence(F.col("lo"), F.col("hi") - 1)).alias("pos"), F.col(value).alias("x")
    )


def ranked_percentiles(df: DataFrame, group: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated percentiles per group for columns of any cardinality.

    Unlike ``percentile_grid``, nothing holds a group's distinct values in memory: values are
    counted, each distinct value gets its starting rank from a distributed ordered scan, and
    the two ranks around (n - 1) p are found with a join on the group plus a rank-interval
    condition.  Returns group columns, ``p`` (the fraction) and ``value`` (double).
    """
    from marquee.operators.sequence import ordered_scan

    group = list(group)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_scan(counts, group, [value], weight="n").select(
        *group, F.col(value).cast("double").alias("_v"), F.col("offset").alias("_lo_rank"),
        (F.col("offset") + F.col("n")).alias("_hi_rank"),
    )
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_total"))
    points = F.array(*[F.lit(float(p)) for p in fractions])
    targets = (
        totals.select(*group, "_total", F.explode(points).alias("p"))
        .withColumn("_pos", (F.col("_total") - 1).cast("double") * F.col("p"))
        .withColumn("_frac", F.col("_pos") - F.floor("_pos"))
        .select(*group, "p", "_frac",
                F.explode(F.array(
                    F.struct(F.lit(0).alias("side"), F.floor("_pos").cast("long").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.ceil("_pos").cast("long").alias("rank")),
                )).alias("_t"))
        .select(*group, "p", "_frac", "_t.side", "_t.rank")
    )
    cond = (F.col("rank") >= F.col("_lo_rank")) & (F.col("rank") < F.col("_hi_rank"))
    joined = targets.join(ranked, group, "inner").filter(cond) if group else targets.crossJoin(ranked).filter(cond)
    both = joined.groupBy(*group, "p", "_frac").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_b"),
    )
    return both.select(*group, "p", (F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))).alias("value"))
