"""Distribution statistics of film length: mean offset, sort, median, percentiles, deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.operators.stats import percent, percentile_grid, sorted_positions

BASELINE_MINUTES = 60
PERCENT_POINTS = [p / 100 for p in range(1, 101)]


def _lengths(spark, source) -> DataFrame:
    return catalog(spark, source).film.select(F.col("length").cast("int").alias("x")).filter(
        F.col("x").isNotNull()
    )


def film_length_mean_above_baseline(spark: SparkSession, source, baseline: float = BASELINE_MINUTES) -> DataFrame:
    return _lengths(spark, source).agg((F.avg("x") - F.lit(float(baseline))).alias("diff"))


FILM_LENGTH_MEAN_ABOVE_BASELINE_SQL = """
SELECT avg(length)::DOUBLE - 60 AS diff FROM film WHERE length IS NOT NULL
"""


def film_length_sorted(spark: SparkSession, source) -> DataFrame:
    """All lengths ascending with 0-based positions, repeats kept."""
    return sorted_positions(_lengths(spark, source), "x").select("pos", F.col("x").cast("int").alias("x"))


FILM_LENGTH_SORTED_SQL = """
SELECT (row_number() OVER (ORDER BY length) - 1)::BIGINT AS pos, length::INTEGER AS x
FROM film WHERE length IS NOT NULL
"""


def film_length_median(spark: SparkSession, source) -> DataFrame:
    return _lengths(spark, source).agg(F.median("x").cast("double").alias("median"))


FILM_LENGTH_MEDIAN_SQL = "SELECT median(length)::DOUBLE AS median FROM film"


def film_length_percentiles(spark: SparkSession, source) -> DataFrame:
    """Exact, linearly interpolated percentiles 1..100 in one aggregation."""
    grid = _lengths(spark, source).agg(percentile_grid("x", PERCENT_POINTS).alias("v"))
    return grid.filter(F.col("v").isNotNull()).select(F.posexplode("v").alias("i", "value")).select(
        (F.col("i") + 1).cast("int").alias("p"), "value"
    )


FILM_LENGTH_PERCENTILES_SQL = """
WITH s AS (SELECT quantile_cont(length, [%s]) AS v FROM film WHERE length IS NOT NULL)
SELECT p::INTEGER AS p, v[p]::DOUBLE AS value FROM s, range(1, 101) t(p) WHERE v IS NOT NULL
""" % ", ".join(repr(p) for p in PERCENT_POINTS)


def film_length_first_percentile_above(
    spark: SparkSession, source, threshold: float = BASELINE_MINUTES
) -> DataFrame:
    """The smallest percentile value strictly above ``threshold`` (a value, not a rank)."""
    pct = film_length_percentiles(spark, source)
    return pct.agg(F.min(F.when(F.col("value") > threshold, F.col("value"))).alias("value"))


FILM_LENGTH_FIRST_PERCENTILE_ABOVE_SQL = f"""
SELECT min(value) FILTER (WHERE value > 60) AS value FROM ({FILM_LENGTH_PERCENTILES_SQL})
"""


def film_length_percent_above(spark: SparkSession, source, threshold: float = BASELINE_MINUTES) -> DataFrame:
    x = _lengths(spark, source)
    return x.agg(percent(F.count_if(F.col("x") > threshold), F.count(F.lit(1))).alias("percent"))


FILM_LENGTH_PERCENT_ABOVE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE 100.0 * count(*) FILTER (WHERE length > 60) / count(*) END AS percent
FROM film WHERE length IS NOT NULL
"""


def film_length_population_std(spark: SparkSession, source) -> DataFrame:
    return _lengths(spark, source).agg(F.stddev_pop("x").alias("std"))


FILM_LENGTH_POPULATION_STD_SQL = """
SELECT stddev_pop(length)::DOUBLE AS std FROM film WHERE length IS NOT NULL
"""
