"""Census statistics: grouped counts, means, deviations, shares and age bands.

Grouping keys drop nulls (a null key is not a group) while null comparisons count as false and
stay in denominators.  Every statistic is one aggregation, so the census is read once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.schemas import SCHEMAS
from marquee.operators.stats import describe, percent

HIGH_EARNER = ">50K"

# Age bands, half-open [low, high): label, low, high.
AGE_GROUPS = (("young", 16, 35), ("adult", 35, 70), ("retiree", 70, 100))

# Education levels counted as college-level.
HIGHER_EDUCATION = ("Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate")

# Text that marks an unknown value in workclass, occupation and native_country.
UNKNOWN = "?"

CENSUS_SCHEMA = SCHEMAS["census"]


def age_group(age) -> "F.Column":
    """Band label of an age, null outside every band (and for a null age)."""
    a = F.col(age) if isinstance(age, str) else age
    label = F.lit(None).cast("string")
    for name, low, high in reversed(AGE_GROUPS):
        label = F.when((a >= low) & (a < high), F.lit(name)).otherwise(label)
    return label


def _age_group_rank(col) -> "F.Column":
    rank = F.lit(len(AGE_GROUPS))
    for i, (name, _, _) in reversed(list(enumerate(AGE_GROUPS))):
        rank = F.when(F.col(col) == name, F.lit(i)).otherwise(rank)
    return rank


_AGE_GROUP_SQL = (
    "CASE WHEN age >= 16 AND age < 35 THEN 'young' WHEN age >= 35 AND age < 70 THEN 'adult' "
    "WHEN age >= 70 AND age < 100 THEN 'retiree' END"
)


def census_age_groups(spark: SparkSession, source) -> DataFrame:
    """Each distinct age (null included) with its band and how many rows have it."""
    c = catalog(spark, source).census
    return c.groupBy("age").agg(F.count(F.lit(1)).alias("people")).select(
        "age", age_group("age").alias("age_group"), "people"
    )


CENSUS_AGE_GROUPS_SQL = f"""
SELECT age, {_AGE_GROUP_SQL} AS age_group, count(*)::BIGINT AS people FROM census GROUP BY age
"""


def census_high_earners_by_age_group(spark: SparkSession, source) -> DataFrame:
    """High earners per age band (bands without high earners are absent)."""
    c = catalog(spark, source).census
    return (
        c.filter(F.col("salary") == HIGH_EARNER)
        .select(age_group("age").alias("age_group"))
        .filter(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("count"))
    )


CENSUS_HIGH_EARNERS_BY_AGE_GROUP_SQL = f"""
SELECT age_group, count(*)::BIGINT AS count FROM (
  SELECT {_AGE_GROUP_SQL} AS age_group FROM census WHERE salary = '>50K')
WHERE age_group IS NOT NULL GROUP BY age_group
"""


def census_top_age_group(spark: SparkSession, source) -> DataFrame:
    """The band with the most high earners by count; ties go to the younger band."""
    counts = census_high_earners_by_age_group(spark, source)
    return counts.orderBy(F.desc("count"), _age_group_rank("age_group")).limit(1).select("age_group")


CENSUS_TOP_AGE_GROUP_SQL = f"""
SELECT age_group FROM ({CENSUS_HIGH_EARNERS_BY_AGE_GROUP_SQL})
ORDER BY count DESC,
  CASE age_group WHEN 'young' THEN 0 WHEN 'adult' THEN 1 ELSE 2 END
LIMIT 1
"""


def census_occupation_profile(spark: SparkSession, source) -> DataFrame:
    """Per occupation (``?`` included): size, mean age and shortest working week."""
    c = catalog(spark, source).census
    return (
        c.filter(F.col("occupation").isNotNull())
        .groupBy("occupation")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("age").alias("avg_age"),
            F.min("hours_per_week").alias("min_hours"),
        )
    )


CENSUS_OCCUPATION_PROFILE_SQL = """
SELECT occupation, count(*)::BIGINT AS count, avg(age)::DOUBLE AS avg_age,
  min(hours_per_week) AS min_hours
FROM census WHERE occupation IS NOT NULL GROUP BY occupation
"""


def census_occupation_filter(
    spark: SparkSession, source, max_avg_age: float = 40, min_hours_above: int = 5
) -> DataFrame:
    """Occupation profiles with mean age at most ``max_avg_age`` and all hours above a floor."""
    return census_occupation_profile(spark, source).filter(
        (F.col("avg_age") <= max_avg_age) & (F.col("min_hours") > min_hours_above)
    )


CENSUS_OCCUPATION_FILTER_SQL = f"""
SELECT * FROM ({CENSUS_OCCUPATION_PROFILE_SQL}) WHERE avg_age <= 40 AND min_hours > 5
"""


def census_age_quantiles_approx(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per race and sex from a mergeable quantile summary.

    ``percentile_approx`` returns observed values whose rank error is at most n / accuracy,
    far inside a 1% rank tolerance, in memory independent of the group size.
    """
    c = catalog(spark, source).census
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        c.filter(F.col("race").isNotNull() & F.col("sex").isNotNull() & F.col("age").isNotNull())
        .groupBy("race", "sex")
        .agg(F.count("age").alias("n"), q.alias("q"))
        .select("race", "sex", "n",
                F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def census_sex_counts(spark: SparkSession, source) -> DataFrame:
    """Rows per sex value, most frequent first."""
    c = catalog(spark, source).census
    return (
        c.filter(F.col("sex").isNotNull())
        .groupBy("sex")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("sex"))
    )


CENSUS_SEX_COUNTS_SQL = """
SELECT sex, count(*)::BIGINT AS count FROM census WHERE sex IS NOT NULL
GROUP BY sex ORDER BY count DESC, sex
"""


def census_male_mean_age(spark: SparkSession, source) -> DataFrame:
    c = catalog(spark, source).census
    return c.filter(F.col("sex") == "Male").agg(F.avg("age").alias("avg_age"))


CENSUS_MALE_MEAN_AGE_SQL = "SELECT avg(age)::DOUBLE AS avg_age FROM census WHERE sex = 'Male'"


def census_country_share(spark: SparkSession, source, country: str = "United-States") -> DataFrame:
    """Percentage of all rows whose native_country is ``country``."""
    c = catalog(spark, source).census
    return c.agg(percent(F.count_if(F.col("native_country") == country), F.count(F.lit(1))).alias("percent"))


CENSUS_COUNTRY_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE 100.0 * count(*) FILTER (WHERE native_country = 'United-States') / count(*) END AS percent
FROM census
"""


def census_age_by_salary(spark: SparkSession, source) -> DataFrame:
    """Mean and sample deviation of age per salary class."""
    c = catalog(spark, source).census
    return (
        c.filter(F.col("salary").isNotNull())
        .groupBy("salary")
        .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age"))
    )


CENSUS_AGE_BY_SALARY_SQL = """
SELECT salary, avg(age)::DOUBLE AS mean_age, stddev_samp(age)::DOUBLE AS std_age
FROM census WHERE salary IS NOT NULL GROUP BY salary
"""


def census_high_earner_education(spark: SparkSession, source) -> DataFrame:
    """Whether every high earner has a college-level education (true when there are none)."""
    c = catalog(spark, source).census
    outside = F.count_if(
        (F.col("salary") == HIGH_EARNER)
        & ~F.coalesce(F.col("education").isin(*HIGHER_EDUCATION), F.lit(False))
    )
    return c.agg((outside == 0).alias("all_higher_education"))


CENSUS_HIGH_EARNER_EDUCATION_SQL = """
SELECT count(*) FILTER (WHERE salary = '>50K' AND NOT coalesce(education IN
  ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'), false)) = 0
  AS all_higher_education
FROM census
"""


def census_age_describe(spark: SparkSession, source) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of age per race and sex."""
    c = catalog(spark, source).census
    return describe(
        c.filter(F.col("race").isNotNull() & F.col("sex").isNotNull()), ["race", "sex"], "age"
    )


CENSUS_AGE_DESCRIBE_SQL = """
SELECT race, sex, count(age)::BIGINT AS count, avg(age)::DOUBLE AS mean,
  stddev_samp(age)::DOUBLE AS std, min(age) AS min,
  quantile_cont(age, 0.25)::DOUBLE AS p25, quantile_cont(age, 0.5)::DOUBLE AS p50,
  quantile_cont(age, 0.75)::DOUBLE AS p75, max(age) AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""


def census_age_max_lookup(
    spark: SparkSession, source, race: str = "Asian-Pac-Islander", sex: str = "Male"
) -> DataFrame:
    """One cell of the per-group summary: the maximum age of one (race, sex) group."""
    summary = census_age_describe(spark, source)
    cell = summary.filter((F.col("race") == race) & (F.col("sex") == sex))
    return cell.agg(F.max("max").alias("max_age"))


CENSUS_AGE_MAX_LOOKUP_SQL = """
SELECT max(age) AS max_age FROM census WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'
"""


def census_married_high_share(spark: SparkSession, source) -> DataFrame:
    """Among men, the high-earner percentage for married and for unmarried men."""
    c = catalog(spark, source).census
    married = F.coalesce(F.col("marital_status").startswith("Married"), F.lit(False))
    return (
        c.filter(F.col("sex") == "Male")
        .groupBy(married.alias("married"))
        .agg(percent(F.count_if(F.col("salary") == HIGH_EARNER), F.count(F.lit(1))).alias("percent"))
    )


CENSUS_MARRIED_HIGH_SHARE_SQL = """
SELECT coalesce(starts_with(marital_status, 'Married'), false) AS married,
  100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) AS percent
FROM census WHERE sex = 'Male' GROUP BY 1
"""


def census_max_hours_stats(spark: SparkSession, source) -> DataFrame:
    """The longest working week, how many work it, and their high-earner percentage."""
    c = catalog(spark, source).census
    per_hours = (
        c.filter(F.col("hours_per_week").isNotNull())
        .groupBy("hours_per_week")
        .agg(F.count(F.lit(1)).alias("workers"), F.count_if(F.col("salary") == HIGH_EARNER).alias("high"))
    )
    return (
        per_hours.orderBy(F.desc("hours_per_week"))
        .limit(1)
        .select(
            F.col("hours_per_week").alias("max_hours"),
            "workers",
            percent(F.col("high"), F.col("workers")).alias("percent"),
        )
    )


CENSUS_MAX_HOURS_STATS_SQL = """
SELECT hours_per_week AS max_hours, count(*)::BIGINT AS workers,
  100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) AS percent
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
GROUP BY hours_per_week
"""


def census_hours_by_salary_country(spark: SparkSession, source) -> DataFrame:
    """Mean weekly hours per (salary, native_country) pair, both known."""
    c = catalog(spark, source).census
    return (
        c.filter(F.col("salary").isNotNull() & F.col("native_country").isNotNull())
        .groupBy("salary", "native_country")
        .agg(F.avg("hours_per_week").alias("mean_hours"))
    )


CENSUS_HOURS_BY_SALARY_COUNTRY_SQL = """
SELECT salary, native_country, avg(hours_per_week)::DOUBLE AS mean_hours FROM census
WHERE salary IS NOT NULL AND native_country IS NOT NULL GROUP BY salary, native_country
"""
