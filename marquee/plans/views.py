"""Reporting views over the rental tables: people lists, film lists and sales summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.functions.text import capitalised, full_name, sorted_join
from marquee.plans.rental import cast_pairs, category_totals


def actor_info(spark: SparkSession, source) -> DataFrame:
    """Per actor: ``Category: title, title`` entries for every category they play in, joined.

    A film counts once per actor and category; equal titles of different films both appear;
    null when the actor has no film with a category.
    """
    cat = catalog(spark, source)
    film_categories = cat.film_category.select("film_id", "category").distinct()
    per_category = (
        cast_pairs(spark, cat)
        .join(cat.film.select("film_id", "title"), "film_id")
        .join(film_categories, "film_id")
        .groupBy("actor_id", "category")
        .agg(sorted_join("title").alias("titles"))
        .select("actor_id", F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("entry"))
    )
    per_actor = per_category.groupBy("actor_id").agg(sorted_join("entry", distinct=True).alias("film_info"))
    return cat.actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left")


ACTOR_INFO_SQL = """
WITH cp AS (SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa
            WHERE fa.actor_id IN (SELECT actor_id FROM actor)),
fc AS (SELECT DISTINCT film_id, category FROM film_category),
e AS (
  SELECT cp.actor_id, fc.category || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM cp JOIN film f ON f.film_id = cp.film_id JOIN fc ON fc.film_id = cp.film_id
  GROUP BY cp.actor_id, fc.category),
fi AS (SELECT actor_id, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info
       FROM e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, fi.film_info
FROM actor a LEFT JOIN fi ON fi.actor_id = a.actor_id
"""


def customer_list(spark: SparkSession, source) -> DataFrame:
    """Renters with name, address, city, country and an ``active`` note from ``activebool``."""
    r = catalog(spark, source).renter
    return r.select(
        F.col("customer_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), "active").otherwise("").alias("notes"),
        F.col("store_id").alias("sid"),
    )


CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address,
  postal_code AS zip_code, phone, city, country,
  CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""


def _film_list(spark: SparkSession, source, cast_name) -> DataFrame:
    cat = catalog(spark, source)
    names = (
        cast_pairs(spark, cat)
        .join(cat.actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .select("film_id", cast_name.alias("actor"))
        .groupBy("film_id")
        .agg(sorted_join("actor").alias("actors"))
    )
    categories = cat.film_category.select("film_id", "category").distinct()
    films = cat.film.select(
        "film_id", "title", "description", F.col("rental_rate").alias("price"), "length", "rating"
    )
    return (
        films.join(categories, "film_id")
        .join(names, "film_id")
        .select(
            F.col("film_id").alias("fid"),
            "title",
            "description",
            "category",
            "price",
            "length",
            "rating",
            "actors",
        )
    )


def film_list(spark: SparkSession, source) -> DataFrame:
    """One row per film and category with its cast as ``First Last`` names, sorted and joined."""
    return _film_list(spark, source, full_name("first_name", "last_name"))


def film_list_capitalized(spark: SparkSession, source) -> DataFrame:
    """``film_list`` with each cast name capitalised per part and no space between the parts."""
    return _film_list(
        spark, source, F.concat(capitalised("first_name"), capitalised("last_name"))
    )


_FILM_LIST_SQL = """
WITH cp AS (SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa
            WHERE fa.actor_id IN (SELECT actor_id FROM actor)),
names AS (
  SELECT cp.film_id, string_agg({name}, ', ' ORDER BY {name}) AS actors
  FROM cp JOIN actor a ON a.actor_id = cp.actor_id GROUP BY cp.film_id),
fc AS (SELECT DISTINCT film_id, category FROM film_category)
SELECT f.film_id AS fid, f.title, f.description, fc.category, f.rental_rate AS price,
  f.length, f.rating, n.actors
FROM film f JOIN fc ON fc.film_id = f.film_id JOIN names n ON n.film_id = f.film_id
"""

FILM_LIST_SQL = _FILM_LIST_SQL.format(name="a.first_name || ' ' || a.last_name")

FILM_LIST_CAPITALIZED_SQL = _FILM_LIST_SQL.format(
    name="upper(substring(a.first_name, 1, 1)) || lower(substring(a.first_name, 2)) || "
    "upper(substring(a.last_name, 1, 1)) || lower(substring(a.last_name, 2))"
)


def sales_by_film_category(spark: SparkSession, source) -> DataFrame:
    """Payment total per category (film row required), largest first."""
    return category_totals(spark, source, require_film=True).orderBy(
        F.desc("total_sales"), F.asc("category")
    )


SALES_BY_FILM_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT fc.category, sum(p.amount)::DECIMAL(15,2) AS total_sales
FROM payment p
JOIN r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = i.film_id
GROUP BY fc.category
ORDER BY total_sales DESC, fc.category
"""


def sales_by_store(spark: SparkSession, source) -> DataFrame:
    """Payment totals per store owning the rented copy, with location and manager."""
    cat = catalog(spark, source)
    per_rental = cat.payment.groupBy("rental_id").agg(F.sum("amount").alias("total"))
    per_store = (
        per_rental.join(cat.rentals("inventory_id"), "rental_id")
        .join(cat.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("total").alias("total"))
    )
    managers = cat.staff.filter(F.col("is_manager")).select(
        "store_id",
        F.concat(F.col("store_city"), F.lit(","), F.col("store_country")).alias("store"),
        full_name("first_name", "last_name").alias("manager"),
        "store_city",
        "store_country",
    )
    return (
        per_store.join(managers, "store_id")
        .orderBy("store_country", "store_city")
        .select("store", "manager", F.col("total").cast("decimal(15,2)").alias("total_sales"))
    )


SALES_BY_STORE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
per_store AS (
  SELECT i.store_id, sum(p.amount) AS total
  FROM payment p JOIN r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.store_id)
SELECT s.store_city || ',' || s.store_country AS store,
  s.first_name || ' ' || s.last_name AS manager, ps.total::DECIMAL(15,2) AS total_sales
FROM per_store ps JOIN staff s ON s.store_id = ps.store_id AND s.is_manager
ORDER BY s.store_country, s.store_city
"""


def staff_list(spark: SparkSession, source) -> DataFrame:
    """Staff with their own address, city and country, and their store."""
    s = catalog(spark, source).staff
    return s.select(
        F.col("staff_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("sid"),
    )


STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address,
  postal_code AS zip_code, phone, city, country, store_id AS sid
FROM staff
"""


def category_title_list(spark: SparkSession, source) -> DataFrame:
    """Per category: the distinct titles of its films, sorted by code point and joined."""
    cat = catalog(spark, source)
    return (
        cat.film_category.select("film_id", "category")
        .join(cat.film.select("film_id", "title"), "film_id")
        .groupBy("category")
        .agg(sorted_join("title", distinct=True).alias("titles"))
    )


CATEGORY_TITLE_LIST_SQL = """
SELECT fc.category, string_agg(DISTINCT f.title, ', ' ORDER BY f.title) AS titles
FROM film_category fc JOIN film f ON f.film_id = fc.film_id
GROUP BY fc.category
"""
