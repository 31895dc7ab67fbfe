"""Audits of the rental tables: declared rules and references that point to no row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.operators.integrity import duplicate_keys, orphans, shared_natural_keys, value_rule_violations

# Film ratings allowed by the rental schema.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
# Release years allowed by the rental schema's year domain.
YEAR_RANGE = (1901, 2155)
# Longest first or last name of an actor.
MAX_ACTOR_NAME = 45

# (child table, column, parent table, parent key) for every reference between rental tables.
REFERENCES = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
)


def rental_constraint_audit(spark: SparkSession, source) -> DataFrame:
    """Every (rule, key) breaking a declared enumeration, range, length or uniqueness rule."""
    cat = catalog(spark, source)
    film_rules = value_rule_violations(
        cat.film,
        ["film_id"],
        {
            "film_rating": F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS),
            "film_year": ~F.col("release_year").between(*YEAR_RANGE),
        },
    )
    actor_rules = value_rule_violations(
        cat.actor,
        ["actor_id"],
        {
            "actor_name_length": (F.length("first_name") > MAX_ACTOR_NAME)
            | (F.length("last_name") > MAX_ACTOR_NAME)
        },
    )
    rental = cat.table("rental")
    parts = [
        film_rules,
        actor_rules,
        duplicate_keys(rental.select("rental_id"), ["rental_id"], "rental_key"),
        duplicate_keys(cat.film_actor.select("actor_id", "film_id"), ["actor_id", "film_id"], "film_actor_key"),
        shared_natural_keys(rental, ["rental_date", "inventory_id", "customer_id"], "rental_id", "rental_natural_key"),
    ]
    return reduce(DataFrame.unionByName, parts)


RENTAL_CONSTRAINT_AUDIT_SQL = """
SELECT 'film_rating' AS rule, film_id::VARCHAR AS key FROM film
  WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION
SELECT 'film_year', film_id::VARCHAR FROM film WHERE release_year NOT BETWEEN 1901 AND 2155
UNION
SELECT 'actor_name_length', actor_id::VARCHAR FROM actor
  WHERE length(first_name) > 45 OR length(last_name) > 45
UNION
SELECT 'rental_key', rental_id::VARCHAR FROM rental GROUP BY rental_id HAVING count(*) > 1
UNION
SELECT 'film_actor_key', actor_id::VARCHAR || ',' || film_id::VARCHAR FROM film_actor
  GROUP BY actor_id, film_id HAVING count(*) > 1
UNION
SELECT 'rental_natural_key', rental_id::VARCHAR FROM (SELECT DISTINCT rental_date, inventory_id, customer_id, rental_id FROM rental) r
  WHERE (rental_date, inventory_id, customer_id) IN (
    SELECT (rental_date, inventory_id, customer_id) FROM (SELECT DISTINCT rental_date, inventory_id, customer_id, rental_id FROM rental)
    GROUP BY rental_date, inventory_id, customer_id HAVING count(*) > 1)
"""


def rental_orphan_audit(spark: SparkSession, source, references=REFERENCES) -> DataFrame:
    """Per reference and missing value: how many child rows carry a key with no parent row."""
    cat = catalog(spark, source)
    parts = [
        orphans(cat.table(child).select(col), col, cat.table(parent), key, f"{child}.{col}")
        for child, col, parent, key in references
    ]
    return reduce(DataFrame.unionByName, parts)


RENTAL_ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS reference, {col}::BIGINT AS missing_value, count(*)::BIGINT AS child_rows
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)
GROUP BY {col}"""
    for c, col, p, k in REFERENCES
)
