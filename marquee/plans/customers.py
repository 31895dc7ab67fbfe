"""Customers as groups: cohorts by their first month, households by what accounts share; and what staff took from them."""

from __future__ import annotations

import datetime
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.functions.time import utc_month_start
from marquee.operators.graph import components
from marquee.sources.sql import Statements, attach_schema


def customer_retention_cohorts(spark: SparkSession, source) -> DataFrame:
    """Of the customers who first rented in a month (``cohort``), how many rent in it and in each later month.

    A customer is reduced to the set of their months before anything is shuffled by month, so repeated rentals
    change nothing and an account with very many rentals is no more work than its number of months.
    """
    months = catalog(spark, source).rental.groupBy("customer_id").agg(F.collect_set(utc_month_start("rental_date")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("customers"))
    whole = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "customers", (F.col("customers") / whole).alias("share"))


def renter_households(spark: SparkSession, source) -> DataFrame:
    """Accounts that share an address, an email or a phone, directly or through others, as households.

    Every account is linked to the smallest one with the same address, email or phone, not to all of them, so there are at
    most three links an account however many share one.
    """
    renters = catalog(spark, source).renter
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    shared = F.explode(
        F.array(
            F.struct(F.lit("address").alias("kind"), F.col("address_id").cast("string").alias("value")),
            F.struct(F.lit("email").alias("kind"), F.nullif(email, F.lit("")).alias("value")),
            F.struct(F.lit("phone").alias("kind"), F.nullif(phone, F.lit("")).alias("value")),
        )
    )
    keys = renters.select("customer_id", shared.alias("key")).select("customer_id", "key.*").filter("value IS NOT NULL")
    first = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).filter("first < last")
    links = keys.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    found = renters.join(components(links), F.col("customer_id") == F.col("id"), "left")
    found = found.select("customer_id", F.coalesce("component", "customer_id").alias("household_id"))
    sizes = found.groupBy("household_id").agg(F.count("*").alias("members"))
    return found.join(sizes, "household_id").select("customer_id", "household_id", "members")


def named_sql_staff_takings(
    spark: SparkSession, folder: str, period_start: str = "2024-01-01T00:00:00Z", period_end: str = "2024-07-01T00:00:00Z",
    schema: str | None = None,
) -> DataFrame:
    """Number and sum of the payments each staff member took from ``period_start`` up to ``period_end``.

    Runs the stored statement ``staff_takings`` on ``schema``; without one, the tables of ``folder`` are attached as
    a schema of their own.
    """
    schema = schema or attach_schema(spark, f"rental_{zlib.crc32(folder.encode()):08x}", folder, ["staff", "payment"])
    period = {"period_start": datetime.datetime.fromisoformat(period_start), "period_end": datetime.datetime.fromisoformat(period_end)}
    return Statements().run(spark, "staff_takings", schema, **period)


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date AT TIME ZONE 'UTC')::DATE AS month FROM rental),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS everyone FROM f GROUP BY cohort)
SELECT cohort, datediff('month', cohort, month) AS months_later, count(*) AS customers, count(*) / any_value(everyone) AS share
FROM m JOIN f USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month
"""

RENTER_HOUSEHOLDS_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id AS c, 'a' || address_id AS v FROM renter
  UNION SELECT customer_id, 'e' || lower(trim(email, ' ')) FROM renter WHERE trim(email, ' ') <> ''
  UNION SELECT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM renter WHERE phone SIMILAR TO '.*[0-9].*'),
links AS (SELECT DISTINCT a.c AS a, b.c AS b FROM k a JOIN k b USING (v)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
h AS (SELECT a AS customer_id, min(b) AS household_id FROM reach GROUP BY a)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS members FROM h
"""

NAMED_SQL_STAFF_TAKINGS_SQL = """
SELECT s.staff_id, count(p.payment_id) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(20, 2) AS total
FROM staff s LEFT JOIN payment p ON p.staff_id = s.staff_id
  AND p.payment_date >= TIMESTAMPTZ '2024-01-01 00:00:00Z' AND p.payment_date < TIMESTAMPTZ '2024-07-01 00:00:00Z'
GROUP BY s.staff_id
"""
