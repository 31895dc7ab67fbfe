"""The rental questions: rankings, revenue, stock gaps and activity over the film-rental tables.

Every job aggregates the large fact tables (rental, payment) to one row per film (or per
city and film) before joining bridge tables, so a rental is never multiplied by its film's
cast or category rows before it has been counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.functions.time import (
    exact_micro_sum,
    hours_rounded_2,
    instant,
    micros_between,
    seconds_between_truncated,
)
from marquee.operators.ranking import top_k, top_rank_per_group

CHILDREN = "Children"


def films_per_category(spark: SparkSession, source) -> DataFrame:
    """Number of film_category rows per category name, largest first."""
    fc = catalog(spark, source).film_category
    return (
        fc.groupBy(F.col("category").alias("name"))
        .agg(F.count(F.lit(1)).alias("count_films"))
        .orderBy(F.desc("count_films"), F.asc("name"))
    )


FILMS_PER_CATEGORY_SQL = """
SELECT category AS name, count(*)::BIGINT AS count_films
FROM film_category GROUP BY category
ORDER BY count_films DESC, name
"""


def rentals_per_film(spark: SparkSession, source) -> DataFrame:
    """(film_id, rentals): distinct rentals per film whose copy and film rows exist."""
    cat = catalog(spark, source)
    return (
        cat.rentals("inventory_id")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
        .join(cat.film.select("film_id"), "film_id", "left_semi")
    )


def cast_pairs(spark: SparkSession, source) -> DataFrame:
    """Distinct (actor_id, film_id) cast pairs whose actor row exists."""
    cat = catalog(spark, source)
    return (
        cat.film_actor.select("actor_id", "film_id")
        .distinct()
        .join(cat.actor.select("actor_id"), "actor_id", "left_semi")
    )


def top_actors_by_rentals(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most, ties by actor_id."""
    cat = catalog(spark, source)
    per_actor = (
        cast_pairs(spark, cat)
        .join(rentals_per_film(spark, cat), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").cast("bigint").alias("rental_count"))
    )
    named = per_actor.join(cat.actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_k(
        named.select("actor_id", "first_name", "last_name", "rental_count"),
        k,
        F.desc("rental_count"),
        F.asc("actor_id"),
    )


TOP_ACTORS_BY_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
per_film AS (
  SELECT i.film_id, count(*) AS n
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IN (SELECT film_id FROM film)
  GROUP BY i.film_id),
cast_pairs AS (
  SELECT DISTINCT actor_id, film_id FROM film_actor
  WHERE actor_id IN (SELECT actor_id FROM actor))
SELECT a.actor_id, a.first_name, a.last_name, sum(p.n)::BIGINT AS rental_count
FROM cast_pairs c JOIN per_film p ON p.film_id = c.film_id
JOIN actor a ON a.actor_id = c.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY rental_count DESC, a.actor_id
LIMIT 10
"""


def payments_per_film(spark: SparkSession, source, require_film: bool) -> DataFrame:
    """(film_id, total, payments): payments followed through their rental and its copy.

    Payments are summed per rental first (payments and de-duplicated rentals are then both
    keyed by rental_id), the copy's film is attached, and totals are summed per film before
    any bridge table is joined.
    """
    cat = catalog(spark, source)
    per_rental = cat.payment.groupBy("rental_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )
    per_film = (
        per_rental.join(cat.rentals("inventory_id"), "rental_id")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    )
    if require_film:
        per_film = per_film.join(cat.film.select("film_id"), "film_id", "left_semi")
    return per_film


def category_totals(spark: SparkSession, source, require_film: bool = False) -> DataFrame:
    """(category, total_sales): every payment adds its full amount to each category of its film."""
    cat = catalog(spark, source)
    categories = cat.film_category.select("film_id", "category")
    return (
        payments_per_film(spark, cat, require_film)
        .join(categories, "film_id")
        .groupBy("category")
        .agg(F.sum("total").cast("decimal(15,2)").alias("total_sales"))
    )


def top_category_by_revenue(spark: SparkSession, source) -> DataFrame:
    """The category with the largest payment total, ties by name."""
    totals = category_totals(spark, source, require_film=False)
    return top_k(
        totals.select(
            F.col("category").alias("category_name"), F.col("total_sales").alias("total_revenue")
        ),
        1,
        F.desc("total_revenue"),
        F.asc("category_name"),
    )


CATEGORY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT fc.category, sum(p.amount)::DECIMAL(15,2) AS total_sales
FROM payment p
JOIN r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
GROUP BY fc.category
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
SELECT category AS category_name, total_sales AS total_revenue
FROM ({CATEGORY_TOTALS_SQL}) t
ORDER BY total_revenue DESC, category_name
LIMIT 1
"""


def films_not_in_inventory(spark: SparkSession, source) -> DataFrame:
    """Titles of films with no inventory copy, one row per film."""
    cat = catalog(spark, source)
    return (
        cat.film.select("film_id", "title")
        .join(cat.inventory.select("film_id"), "film_id", "left_anti")
        .select("title")
    )


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def top_actors_in_category(
    spark: SparkSession, source, category: str = CHILDREN, k: int = 3
) -> DataFrame:
    """The ``k`` actors cast in the most distinct films of ``category``, ties by actor_id."""
    cat = catalog(spark, source)
    films = (
        cat.film_category.filter(F.col("category") == F.lit(category))
        .select("film_id")
        .join(cat.film.select("film_id"), "film_id", "left_semi")
        .distinct()
    )
    counts = (
        cast_pairs(spark, cat)
        .join(films, "film_id", "left_semi")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("films_count"))
    )
    named = counts.join(cat.actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_k(named, k, F.desc("films_count"), F.asc("actor_id")).select(
        "first_name", "last_name", "films_count"
    )


TOP_ACTORS_IN_CATEGORY_SQL = """
WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc
  WHERE fc.category = 'Children' AND fc.film_id IN (SELECT film_id FROM film)),
cast_pairs AS (
  SELECT DISTINCT actor_id, film_id FROM film_actor
  WHERE actor_id IN (SELECT actor_id FROM actor))
SELECT first_name, last_name, films_count FROM (
  SELECT a.actor_id, a.first_name, a.last_name, count(*)::BIGINT AS films_count
  FROM cast_pairs c JOIN films f ON f.film_id = c.film_id
  JOIN actor a ON a.actor_id = c.actor_id
  GROUP BY a.actor_id, a.first_name, a.last_name
  ORDER BY films_count DESC, a.actor_id
  LIMIT 3)
"""


def city_customer_activity(spark: SparkSession, source) -> DataFrame:
    """Active (active = 1) and inactive (active = 0) renters per city name, most inactive first."""
    renter = catalog(spark, source).renter
    return (
        renter.groupBy("city")
        .agg(
            F.count_if(F.col("active") == 1).alias("active_customer"),
            F.count_if(F.col("active") == 0).alias("not_active_customer"),
        )
        .orderBy(F.desc("not_active_customer"), F.asc("city"))
    )


CITY_CUSTOMER_ACTIVITY_SQL = """
SELECT city,
  count(*) FILTER (WHERE active = 1)::BIGINT AS active_customer,
  count(*) FILTER (WHERE active = 0)::BIGINT AS not_active_customer
FROM renter GROUP BY city
ORDER BY not_active_customer DESC, city
"""


def _qualifying_city(city) -> "F.Column":
    c = F.col(city)
    return c.contains("a") | c.contains("A") | c.contains("-")


def _city_type(city) -> "F.Column":
    return F.when(F.col(city).contains("-"), "city-with-dash").otherwise("city-with-a")


def top_category_hours_by_city(spark: SparkSession, source) -> DataFrame:
    """Per city with an ``a``/``A`` or a dash: the categories with most rental hours, ties kept.

    Hours are summed as exact microseconds; a group whose rentals are all open has a null total,
    which ranks above every number.  Totals are rounded to 2 places after ranking.
    """
    cat = catalog(spark, source)
    cities = cat.renter.filter(_qualifying_city("city")).select("customer_id", "city")
    rentals = cat.rentals("customer_id", "inventory_id", "rental_date", "return_date").select(
        "customer_id", "inventory_id", micros_between("rental_date", "return_date").alias("us")
    )
    per_film = (
        rentals.join(cities, "customer_id")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city", "film_id")
        .agg(exact_micro_sum("us").alias("us"))
        .join(cat.film.select("film_id"), "film_id", "left_semi")
    )
    per_category = (
        per_film.join(cat.film_category.select("film_id", "category"), "film_id")
        .groupBy("city", "category")
        .agg(F.sum("us").alias("us"))
    )
    best = top_rank_per_group(per_category, ["city"], F.col("us").desc_nulls_first())
    return best.select(
        "city",
        "category",
        hours_rounded_2("us").alias("total_hours"),
        _city_type("city").alias("city_type"),
    )


_ROUND_HOURS_SQL = """CASE WHEN {m} IS NULL THEN NULL
  ELSE (CASE WHEN {m} < 0 THEN -1 ELSE 1 END)
       * ((abs({m})::HUGEINT + 18000000) // 36000000)::DOUBLE / 100.0 END"""

TOP_CATEGORY_HOURS_BY_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date
           FROM rental),
c AS (SELECT customer_id, city FROM renter
      WHERE city LIKE '%a%' OR city LIKE '%A%' OR city LIKE '%-%'),
g AS (
  SELECT c.city, fc.category,
         sum((epoch_us(r.return_date) - epoch_us(r.rental_date))::HUGEINT) AS us
  FROM r JOIN c ON c.customer_id = r.customer_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = i.film_id
  GROUP BY c.city, fc.category),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY us DESC NULLS FIRST) AS rk
           FROM g)
SELECT city, category, {_ROUND_HOURS_SQL.format(m="us")} AS total_hours,
  CASE WHEN city LIKE '%-%' THEN 'city-with-dash' ELSE 'city-with-a' END AS city_type
FROM ranked WHERE rk = 1
"""


def top_title_hours_by_city(spark: SparkSession, source) -> DataFrame:
    """The cast-weighted city question: per qualifying city, the titles with most hours × cast.

    Each rental counts once per distinct cast member with an actor row, so the per-film hour
    total is multiplied by the film's cast size (films without such cast drop out).  Times are
    truncated to whole seconds.  A null total ranks below every number.
    """
    cat = catalog(spark, source)
    cities = cat.renter.filter(_qualifying_city("city")).select("customer_id", "city")
    rentals = cat.rentals("customer_id", "inventory_id", "rental_date", "return_date").select(
        "customer_id",
        "inventory_id",
        (seconds_between_truncated("rental_date", "return_date").cast("decimal(20,0)")
         * F.lit(1_000_000)).alias("us"),
    )
    per_film = (
        rentals.join(cities, "customer_id")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city", "film_id")
        .agg(F.sum("us").alias("us"))
    )
    cast_size = cast_pairs(spark, cat).groupBy("film_id").agg(F.count(F.lit(1)).alias("cast_size"))
    titled = (
        per_film.join(cast_size, "film_id")
        .join(cat.film.select("film_id", "title"), "film_id")
        .groupBy("city", "title")
        .agg(F.sum(F.col("us") * F.col("cast_size")).alias("us"))
    )
    best = top_rank_per_group(titled, ["city"], F.col("us").desc_nulls_last())
    return best.select(
        "city",
        F.col("title").alias("category"),
        hours_rounded_2("us").alias("total_hours"),
        _city_type("city").alias("city_type"),
    )


TOP_TITLE_HOURS_BY_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date
           FROM rental),
c AS (SELECT customer_id, city FROM renter
      WHERE city LIKE '%a%' OR city LIKE '%A%' OR city LIKE '%-%'),
cast_pairs AS (
  SELECT DISTINCT actor_id, film_id FROM film_actor
  WHERE actor_id IN (SELECT actor_id FROM actor)),
g AS (
  SELECT c.city, f.title,
         sum(((epoch(date_trunc('second', r.return_date))
              - epoch(date_trunc('second', r.rental_date)))::HUGEINT * 1000000)) AS us
  FROM r JOIN c ON c.customer_id = r.customer_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN cast_pairs cp ON cp.film_id = f.film_id
  GROUP BY c.city, f.title),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY us DESC NULLS LAST) AS rk
           FROM g)
SELECT city, title AS category, {_ROUND_HOURS_SQL.format(m="us")} AS total_hours,
  CASE WHEN city LIKE '%-%' THEN 'city-with-dash' ELSE 'city-with-a' END AS city_type
FROM ranked WHERE rk = 1
"""


def late_rentals(spark: SparkSession, source, as_of: str = "2025-01-01", k: int = 5) -> DataFrame:
    """The first ``k`` by title (then rental_id) of open rentals begun before ``as_of``."""
    cat = catalog(spark, source)
    open_rentals = cat.rentals(
        "customer_id", "inventory_id",
        where=F.col("return_date").isNull() & (F.col("rental_date") < instant(as_of)),
    )
    rows = (
        open_rentals.join(
            cat.renter.select("customer_id", "first_name", "last_name", "phone"), "customer_id"
        )
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(cat.film.select("film_id", "title"), "film_id")
        .select(
            "rental_id",
            F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("customer"),
            "phone",
            "title",
        )
    )
    return top_k(rows, k, F.asc("title"), F.asc("rental_id")).select("customer", "phone", "title")


LATE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id FROM rental
           WHERE return_date IS NULL AND rental_date < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT customer, phone, title FROM (
  SELECT c.last_name || ', ' || c.first_name AS customer, c.phone, f.title, r.rental_id
  FROM r JOIN renter c ON c.customer_id = r.customer_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  ORDER BY f.title, r.rental_id
  LIMIT 5)
"""


def top_films_per_store(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """Per store: the ``k`` films whose copies there were rented most, ties by film_id.

    Rentals are counted per (store, film) with partial aggregation, and the rank filter is
    applied per task before the shuffle, so a busy store never sends all its films to one task.
    """
    cat = catalog(spark, source)
    counts = (
        cat.rentals("inventory_id")
        .join(cat.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
        .groupBy("store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("rentals"), F.asc("film_id"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "store_id", "film_id", "rentals", F.col("rank").cast("int").alias("rank")
    )


TOP_FILMS_PER_STORE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
c AS (SELECT i.store_id, i.film_id, count(*)::BIGINT AS rentals
      FROM r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT store_id, film_id, rentals, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
WHERE rank <= 3
"""
