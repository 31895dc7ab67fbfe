"""Vector, matrix and sequence operators over the rental tables.

Vectors are short fixed-length arrays built per film, renter or store by aggregation; element
work happens in JVM array expressions.  Sequences (rentals of one copy or one renter in time
order) go through ``ordered_scan``, which splits large groups over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.functions.arrays import (
    euclidean,
    exact_product,
    matches_patterns,
    negate_between,
    not_constant,
    zero_first_max,
)
from marquee.functions.time import utc_weekday_index, whole_days_between
from marquee.operators.joins import ordered_pairs
from marquee.operators.sequence import ordered_scan

PATTERNS = ((0, 1), (1, 2))
DAYS = 7


def film_vectors(spark: SparkSession, source) -> DataFrame:
    """(film_id, v): [rental_duration, length or 0, number of special features or 0]."""
    f = catalog(spark, source).film
    features = F.when(F.col("special_features").isNotNull(), F.size("special_features")).otherwise(0)
    return f.select(
        "film_id",
        F.array(
            F.col("rental_duration").cast("bigint"),
            F.coalesce(F.col("length").cast("bigint"), F.lit(0).cast("bigint")),
            features.cast("bigint"),
        ).alias("v"),
    )


def film_vector_negate_between(spark: SparkSession, source, low: int = 3, high: int = 8) -> DataFrame:
    return film_vectors(spark, source).select("film_id", negate_between("v", low, high).alias("v"))


_FILM_VECTOR_SQL = """[rental_duration::BIGINT, coalesce(length, 0)::BIGINT,
   coalesce(len(special_features), 0)::BIGINT]"""

FILM_VECTOR_NEGATE_BETWEEN_SQL = f"""
SELECT film_id, list_transform({_FILM_VECTOR_SQL}, lambda x: CASE WHEN x > 3 AND x < 8 THEN -x ELSE x END) AS v
FROM film
"""


def film_vector_zero_first_max(spark: SparkSession, source) -> DataFrame:
    return film_vectors(spark, source).select("film_id", zero_first_max("v").alias("v"))


FILM_VECTOR_ZERO_FIRST_MAX_SQL = f"""
WITH f AS (SELECT film_id, {_FILM_VECTOR_SQL} AS v FROM film)
SELECT film_id, list_transform(v, lambda x, i: CASE WHEN i = list_position(v, list_max(v))
                                              THEN 0::BIGINT ELSE x END) AS v
FROM f
"""


def film_stock_vectors(spark: SparkSession, source) -> DataFrame:
    """(film_id, v): [film_category rows, inventory rows, distinct cast actor_ids] per film."""
    cat = catalog(spark, source)
    cats = cat.film_category.groupBy("film_id").agg(F.count(F.lit(1)).alias("c"))
    copies = cat.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("i"))
    cast = cat.film_actor.select("film_id", "actor_id").distinct().groupBy("film_id").agg(
        F.count(F.lit(1)).alias("a")
    )
    zero = F.lit(0).cast("bigint")
    return (
        cat.film.select("film_id")
        .join(cats, "film_id", "left")
        .join(copies, "film_id", "left")
        .join(cast, "film_id", "left")
        .select(
            "film_id",
            F.array(F.coalesce("c", zero), F.coalesce("i", zero), F.coalesce("a", zero)).alias("v"),
        )
    )


def film_vectors_matching_patterns(spark: SparkSession, source, patterns=PATTERNS) -> DataFrame:
    """Films whose stock vector matches every pattern row by exact element counts."""
    return film_stock_vectors(spark, source).filter(matches_patterns("v", patterns))


FILM_VECTORS_MATCHING_PATTERNS_SQL = """
WITH c AS (SELECT film_id, count(*) AS n FROM film_category GROUP BY film_id),
i AS (SELECT film_id, count(*) AS n FROM inventory GROUP BY film_id),
a AS (SELECT film_id, count(DISTINCT actor_id) AS n FROM film_actor GROUP BY film_id),
v AS (
  SELECT f.film_id, [coalesce(c.n, 0)::BIGINT, coalesce(i.n, 0)::BIGINT, coalesce(a.n, 0)::BIGINT] AS v
  FROM film f LEFT JOIN c USING (film_id) LEFT JOIN i USING (film_id) LEFT JOIN a USING (film_id))
SELECT film_id, v FROM v
WHERE len(list_filter(v, lambda x: x IN (0, 1))) = 2 AND len(list_filter(v, lambda x: x IN (1, 2))) = 2
"""


def _weekday_counts(rentals: DataFrame, key: str) -> DataFrame:
    """(key, d0..d6): rentals per UTC weekday, Monday first, in one aggregation."""
    wd = utc_weekday_index("rental_date")
    return rentals.groupBy(key).agg(
        *[F.count_if(wd == d).alias(f"d{d}") for d in range(DAYS)]
    )


def renter_weekday_vectors(spark: SparkSession, source) -> DataFrame:
    """(customer_id, v): every renter's rentals per weekday (all zero without rentals)."""
    cat = catalog(spark, source)
    counts = _weekday_counts(cat.rentals("customer_id", "rental_date"), "customer_id")
    zero = F.lit(0).cast("bigint")
    return cat.renter.select("customer_id").join(counts, "customer_id", "left").select(
        "customer_id", F.array(*[F.coalesce(f"d{d}", zero) for d in range(DAYS)]).alias("v")
    )


def renter_weekday_not_constant(spark: SparkSession, source) -> DataFrame:
    return renter_weekday_vectors(spark, source).filter(not_constant("v"))


_RENTER_WEEKDAY_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, isodow(rental_date AT TIME ZONE 'UTC') - 1 AS d
           FROM rental),
c AS (SELECT customer_id, [count(*) FILTER (WHERE d = 0)::BIGINT, count(*) FILTER (WHERE d = 1)::BIGINT, count(*) FILTER (WHERE d = 2)::BIGINT, count(*) FILTER (WHERE d = 3)::BIGINT, count(*) FILTER (WHERE d = 4)::BIGINT, count(*) FILTER (WHERE d = 5)::BIGINT, count(*) FILTER (WHERE d = 6)::BIGINT] AS v FROM r GROUP BY customer_id),
v AS (SELECT rn.customer_id, coalesce(c.v, [0, 0, 0, 0, 0, 0, 0]::BIGINT[]) AS v
      FROM renter rn LEFT JOIN c USING (customer_id))
"""

RENTER_WEEKDAY_NOT_CONSTANT_SQL = _RENTER_WEEKDAY_SQL + """
SELECT customer_id, v FROM v WHERE len(list_distinct(v)) > 1
"""


def renter_weekday_unique_vectors(spark: SparkSession, source) -> DataFrame:
    """Distinct weekday vectors of all renters, numbered in lexicographic order."""
    vectors = renter_weekday_vectors(spark, source).select(
        *[F.col("v")[d].alias(f"d{d}") for d in range(DAYS)]
    ).distinct()
    numbered = ordered_scan(vectors, [], [f"d{d}" for d in range(DAYS)])
    return numbered.select("pos", F.array(*[f"d{d}" for d in range(DAYS)]).alias("v"))


RENTER_WEEKDAY_UNIQUE_VECTORS_SQL = _RENTER_WEEKDAY_SQL + """
SELECT (row_number() OVER (ORDER BY v) - 1)::BIGINT AS pos, v FROM (SELECT DISTINCT v FROM v)
"""


def _stores(cat) -> DataFrame:
    return cat.staff.select("store_id").distinct()


def store_profile_vectors(spark: SparkSession, source) -> DataFrame:
    """(store_id, v): [inventory rows, distinct films, renters of the store] per staffed store."""
    cat = catalog(spark, source)
    inv = cat.inventory.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("film_id").alias("films")
    )
    renters = cat.renter.groupBy("store_id").agg(F.count(F.lit(1)).alias("renters"))
    zero = F.lit(0).cast("bigint")
    return (
        _stores(cat)
        .join(inv, "store_id", "left")
        .join(renters, "store_id", "left")
        .select(
            "store_id",
            F.array(F.coalesce("copies", zero), F.coalesce("films", zero), F.coalesce("renters", zero)).alias("v"),
        )
    )


def store_vector_pairs(spark: SparkSession, source) -> DataFrame:
    """All ordered pairs of store profile vectors, self-pairs included."""
    pairs = ordered_pairs(store_profile_vectors(spark, source), "store_id", "v")
    return pairs.select(
        F.col("left_key").alias("left_store"), F.col("right_key").alias("right_store"),
        F.col("left_value").alias("left_v"), F.col("right_value").alias("right_v"),
    )


STORE_VECTOR_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT store_id FROM staff),
i AS (SELECT store_id, count(*) AS copies, count(DISTINCT film_id) AS films FROM inventory GROUP BY store_id),
r AS (SELECT store_id, count(*) AS renters FROM renter GROUP BY store_id),
v AS (SELECT s.store_id, [coalesce(copies, 0)::BIGINT, coalesce(films, 0)::BIGINT,
                          coalesce(renters, 0)::BIGINT] AS v
      FROM s LEFT JOIN i USING (store_id) LEFT JOIN r USING (store_id))
SELECT a.store_id AS left_store, b.store_id AS right_store, a.v AS left_v, b.v AS right_v
FROM v a, v b
"""


def store_weekday_distances(spark: SparkSession, source) -> DataFrame:
    """Euclidean distances between all pairs of stores' weekday rental profiles.

    Seven conditional counts per store in one aggregation; the pairs come from a fixed roster.
    """
    cat = catalog(spark, source)
    per_store = _weekday_counts(
        cat.rentals("inventory_id", "rental_date").join(
            cat.inventory.select("inventory_id", "store_id"), "inventory_id"
        ),
        "store_id",
    )
    zero = F.lit(0.0)
    v = _stores(cat).join(per_store, "store_id", "left").select(
        "store_id", F.array(*[F.coalesce(F.col(f"d{d}").cast("double"), zero) for d in range(DAYS)]).alias("v")
    )
    pairs = ordered_pairs(v, "store_id", "v")
    return pairs.select(
        F.col("left_key").alias("store_i"), F.col("right_key").alias("store_j"),
        euclidean("left_value", "right_value").alias("distance"),
    )


STORE_WEEKDAY_DISTANCES_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date FROM rental),
c AS (SELECT i.store_id, [(count(*) FILTER (WHERE d = 0))::DOUBLE, (count(*) FILTER (WHERE d = 1))::DOUBLE, (count(*) FILTER (WHERE d = 2))::DOUBLE, (count(*) FILTER (WHERE d = 3))::DOUBLE, (count(*) FILTER (WHERE d = 4))::DOUBLE, (count(*) FILTER (WHERE d = 5))::DOUBLE, (count(*) FILTER (WHERE d = 6))::DOUBLE] AS v
      FROM (SELECT inventory_id, isodow(rental_date AT TIME ZONE 'UTC') - 1 AS d FROM r) r
      JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.store_id),
v AS (SELECT s.store_id, coalesce(c.v, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]) AS v
      FROM (SELECT DISTINCT store_id FROM staff) s LEFT JOIN c USING (store_id))
SELECT a.store_id AS store_i, b.store_id AS store_j,
  sqrt(list_sum(list_transform(range(7), lambda k: (a.v[k + 1] - b.v[k + 1]) ^ 2))) AS distance
FROM v a, v b
"""


def category_diagonal_product(spark: SparkSession, source) -> DataFrame:
    """Per category: product of the non-zero diagonal of the matrix of its films' vectors.

    Row r of a category's matrix is its r-th film by film_id; only the first min(rows, 3) rows
    reach the diagonal, so each category keeps its three first films through a rank filter that
    Spark limits per task before the shuffle.  The product is exact; 0 when all are zero.
    """
    cat = catalog(spark, source)
    members = (
        cat.film_category.select("category_id", "film_id")
        .distinct()
        .join(film_vectors(spark, cat), "film_id")
    )
    w = Window.partitionBy("category_id").orderBy("film_id")
    first_rows = members.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 3)
    diag = first_rows.select("category_id", F.get(F.col("v"), (F.col("rn") - 1).cast("int")).alias("d"))
    nonzero = F.filter(F.collect_list("d"), lambda x: x != 0)
    return diag.groupBy("category_id").agg(nonzero.alias("nz")).select(
        "category_id",
        F.when(F.size("nz") == 0, F.lit(0).cast("bigint")).otherwise(exact_product("nz")).alias("product"),
    )


CATEGORY_DIAGONAL_PRODUCT_SQL = f"""
WITH m AS (
  SELECT fc.category_id, f.film_id, {_FILM_VECTOR_SQL} AS v,
         row_number() OVER (PARTITION BY fc.category_id ORDER BY f.film_id) - 1 AS r
  FROM (SELECT DISTINCT category_id, film_id FROM film_category) fc
  JOIN film f ON f.film_id = fc.film_id),
d AS (SELECT category_id, v[r + 1] AS x FROM m WHERE r < 3)
SELECT category_id,
  CASE WHEN count(*) FILTER (WHERE x <> 0) = 0 THEN 0
       ELSE product(x) FILTER (WHERE x <> 0)::BIGINT END AS product
FROM d GROUP BY category_id
"""


def rentals_paid_multiset_equal(spark: SparkSession, source) -> DataFrame:
    """Per customer: whether their rentals and the rentals they paid for are the same multiset.

    Compared as counts per (customer, rental_id) joined in full, so no customer's list is ever
    gathered in one place; a rental paid twice or never makes the customer unequal.
    """
    cat = catalog(spark, source)
    made = cat.rentals("customer_id").groupBy("customer_id", "rental_id").agg(F.count(F.lit(1)).alias("x"))
    paid = cat.payment.groupBy("customer_id", "rental_id").agg(F.count(F.lit(1)).alias("y"))
    both = made.join(paid, ["customer_id", "rental_id"], "full")
    differs = F.coalesce(F.col("x"), F.lit(0)) != F.coalesce(F.col("y"), F.lit(0))
    return both.groupBy("customer_id").agg((F.count_if(differs) == 0).alias("equal"))


RENTALS_PAID_MULTISET_EQUAL_SQL = """
WITH x AS (SELECT customer_id, rental_id, count(*) AS x FROM (SELECT DISTINCT rental_id, customer_id FROM rental)
           GROUP BY 1, 2),
y AS (SELECT customer_id, rental_id, count(*) AS y FROM payment GROUP BY 1, 2)
SELECT customer_id, count(*) FILTER (WHERE coalesce(x, 0) <> coalesce(y, 0)) = 0 AS equal
FROM x FULL JOIN y USING (customer_id, rental_id) GROUP BY customer_id
"""


def copy_max_days_after_zero(spark: SparkSession, source) -> DataFrame:
    """Per copy: the longest rental (whole days) that directly followed a same-day (0-day) one."""
    cat = catalog(spark, source)
    days = cat.rentals("inventory_id", "rental_date", "return_date").select(
        "inventory_id", "rental_date", "rental_id",
        whole_days_between("rental_date", "return_date").alias("x"),
    )
    scanned = ordered_scan(days, ["inventory_id"], ["rental_date", "rental_id"], "x")
    return scanned.groupBy("inventory_id").agg(
        F.max(F.when(F.col("prev") == 0, F.col("x"))).alias("max_after_zero")
    )


COPY_MAX_DAYS_AFTER_ZERO_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental),
x AS (SELECT inventory_id,
        floor((epoch_us(return_date) - epoch_us(rental_date)) / 86400000000.0)::BIGINT AS x,
        rental_date, rental_id FROM r),
p AS (SELECT inventory_id, x, lag(x) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS prev
      FROM x)
SELECT inventory_id, max(x) FILTER (WHERE prev = 0) AS max_after_zero FROM p GROUP BY inventory_id
"""


def renter_store_runs(spark: SparkSession, source) -> DataFrame:
    """Run-length encoding of the stores each customer rents from, in time order."""
    cat = catalog(spark, source)
    stores = cat.rentals("customer_id", "inventory_id", "rental_date").join(
        cat.inventory.select("inventory_id", "store_id"), "inventory_id"
    )
    scanned = ordered_scan(
        stores.select("customer_id", "rental_date", "rental_id", "store_id"),
        ["customer_id"],
        ["rental_date", "rental_id"],
        "store_id",
    )
    return scanned.groupBy("customer_id", F.col("run").alias("run_no")).agg(
        F.min("store_id").alias("store_id"), F.count(F.lit(1)).alias("run_length")
    )


RENTER_STORE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date FROM rental),
s AS (SELECT r.customer_id, r.rental_date, r.rental_id, i.store_id
      FROM r JOIN inventory i ON i.inventory_id = r.inventory_id),
f AS (SELECT *, CASE WHEN lag(store_id) OVER w IS NULL OR lag(store_id) OVER w <> store_id
                     THEN 1 ELSE 0 END AS chg
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run_no FROM f)
SELECT customer_id, run_no::BIGINT AS run_no, min(store_id) AS store_id, count(*)::BIGINT AS run_length
FROM g GROUP BY customer_id, run_no
"""


def renter_rental_gaps(spark: SparkSession, source, min_days: int = 30) -> DataFrame:
    """Rentals that start more than ``min_days`` whole days after the renter's previous rental
    (in rental_date, rental_id order) was returned; an open previous rental leaves no gap.

    The previous rental's return time comes from the distributed ordered scan, so the walk-in
    account's long history is split across tasks.
    """
    cat = catalog(spark, source)
    rentals = cat.rentals("customer_id", "rental_date", "return_date")
    scanned = ordered_scan(rentals, ["customer_id"], ["rental_date", "rental_id"], "return_date")
    gap = whole_days_between(F.col("prev"), F.col("rental_date"))
    return scanned.filter(gap > min_days).select(
        "customer_id", "rental_id", "rental_date", F.col("prev").alias("previous_return"), gap.alias("gap_days")
    )


RENTER_RENTAL_GAPS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date, return_date FROM rental),
p AS (SELECT *, lag(return_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS prev FROM r),
g AS (SELECT customer_id, rental_id, rental_date, prev AS previous_return,
        floor((epoch_us(rental_date) - epoch_us(prev)) / 86400000000.0)::BIGINT AS gap_days FROM p)
SELECT * FROM g WHERE gap_days > 30
"""
