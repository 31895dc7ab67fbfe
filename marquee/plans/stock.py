"""Stock, balances and rental bookkeeping: the stored functions, answered for every key at once.

Each job returns the answer for all copies, films or customers in one plan; callers that want
one key filter the result, and Catalyst pushes that filter into the scans.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.operators.sequence import ordered_scan
from marquee.functions.time import (
    MICROS_PER_HOUR,
    exact_micro_sum,
    instant,
    micros_between,
    utc_date,
    utc_month_start,
    whole_days_between,
)
from marquee.sources.sql import named_query

AS_OF = "2025-01-01T00:00:00Z"


def open_copies(spark: SparkSession, source) -> DataFrame:
    """Distinct inventory_ids with at least one rental whose return_date is null.

    Repeated rental rows change nothing here, so no de-duplication of the rental table is needed;
    the filter is pushed into the scan and only open rentals are shuffled.
    """
    rental = catalog(spark, source).table("rental")
    return rental.filter(F.col("return_date").isNull()).select("inventory_id").distinct()


def inventory_in_stock(spark: SparkSession, source) -> DataFrame:
    """Per copy: false when some rental of it is still open, true otherwise."""
    cat = catalog(spark, source)
    out = open_copies(spark, cat).withColumn("_out", F.lit(True))
    return cat.inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id,
  NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
              AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""


def _filtered_inventory(cat, film_id=None, store_id=None) -> DataFrame:
    inv = cat.inventory.select("film_id", "store_id", "inventory_id")
    if film_id is not None:
        inv = inv.filter(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        inv = inv.filter(F.col("store_id") == F.lit(store_id))
    return inv


def film_in_stock(spark: SparkSession, source, film_id=None, store_id=None) -> DataFrame:
    """Copies with no open rental, optionally for one film and store."""
    cat = catalog(spark, source)
    return _filtered_inventory(cat, film_id, store_id).join(
        open_copies(spark, cat), "inventory_id", "left_anti"
    ).select("film_id", "store_id", "inventory_id")


FILM_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                  AND r.return_date IS NULL)
"""


def film_not_in_stock(spark: SparkSession, source, film_id=None, store_id=None) -> DataFrame:
    """Copies with at least one open rental, optionally for one film and store."""
    cat = catalog(spark, source)
    return _filtered_inventory(cat, film_id, store_id).join(
        open_copies(spark, cat), "inventory_id", "left_semi"
    ).select("film_id", "store_id", "inventory_id")


FILM_NOT_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
              AND r.return_date IS NULL)
"""


def open_holders(spark: SparkSession, source) -> DataFrame:
    """(inventory_id, customer_id, rental_date) of each copy's latest open rental.

    Latest by rental_date, ties by the largest rental_id; ``max_by`` over a struct is a plain
    aggregate, so map-side partial aggregation keeps a popular copy from overloading one task.
    """
    rental = catalog(spark, source).table("rental")
    latest = F.max_by(
        F.struct("customer_id", "rental_date"), F.struct("rental_date", "rental_id")
    )
    return (
        rental.filter(F.col("return_date").isNull())
        .groupBy("inventory_id")
        .agg(latest.alias("h"))
        .select("inventory_id", "h.customer_id", "h.rental_date")
    )


def inventory_held_by_customer(spark: SparkSession, source) -> DataFrame:
    """Per copy: the customer of its latest open rental, or null."""
    cat = catalog(spark, source)
    return cat.inventory.select("inventory_id").join(
        open_holders(spark, cat).select("inventory_id", "customer_id"), "inventory_id", "left"
    )


INVENTORY_HELD_BY_CUSTOMER_SQL = """
WITH o AS (
  SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id
  FROM rental WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, o.customer_id FROM inventory i LEFT JOIN o USING (inventory_id)
"""


def customer_balance(spark: SparkSession, source, as_of: str = AS_OF) -> DataFrame:
    """Per renter: rental fees plus late fees minus payments, up to and including ``as_of``.

    Late fee per rental is one dollar per whole day beyond the film's rental duration; open
    rentals owe none.  Missing parts count as 0 and the total is not capped.
    """
    cat = catalog(spark, source)
    t = instant(as_of)
    copies = cat.inventory.select("inventory_id", "film_id").join(
        cat.film.select("film_id", "rental_rate", "rental_duration"), "film_id"
    )
    rentals = cat.rentals(
        "customer_id", "inventory_id", "rental_date", "return_date", where=F.col("rental_date") <= t
    )
    late_days = F.greatest(
        F.coalesce(
            whole_days_between("rental_date", "return_date") - F.col("rental_duration"), F.lit(0)
        ),
        F.lit(0),
    )
    charges = (
        rentals.join(copies, "inventory_id")
        .groupBy("customer_id")
        .agg(
            F.sum("rental_rate").alias("fees"),
            F.sum(late_days.cast("decimal(20,0)")).alias("late"),
        )
    )
    paid = (
        cat.payment.filter(F.col("payment_date") <= t)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("paid"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        cat.renter.select("customer_id")
        .join(charges, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            (F.coalesce("fees", zero) + F.coalesce("late", zero) - F.coalesce("paid", zero))
            .cast("decimal(20,2)")
            .alias("balance"),
        )
    )


CUSTOMER_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date
           FROM rental WHERE rental_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
ch AS (
  SELECT r.customer_id, sum(f.rental_rate) AS fees,
    sum(greatest(coalesce(floor((epoch_us(r.return_date) - epoch_us(r.rental_date))
                                 / 86400000000.0) - f.rental_duration, 0), 0)) AS late
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  GROUP BY r.customer_id),
pa AS (SELECT customer_id, sum(amount) AS paid FROM payment
       WHERE payment_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id)
SELECT c.customer_id,
  (coalesce(ch.fees, 0) + coalesce(ch.late, 0) - coalesce(pa.paid, 0))::DECIMAL(20,2) AS balance
FROM renter c LEFT JOIN ch USING (customer_id) LEFT JOIN pa USING (customer_id)
"""


def rental_month_end(spark: SparkSession, source) -> DataFrame:
    """Per rental: the last day of the UTC month of its rental and of its return."""
    r = catalog(spark, source).rentals("rental_date", "return_date")
    return r.select(
        "rental_id",
        F.last_day(utc_date("rental_date")).alias("rental_month_end"),
        F.last_day(utc_date("return_date")).alias("return_month_end"),
    )


RENTAL_MONTH_END_SQL = """
SELECT DISTINCT rental_id, last_day((rental_date AT TIME ZONE 'UTC')::DATE) AS rental_month_end,
  last_day((return_date AT TIME ZONE 'UTC')::DATE) AS return_month_end
FROM rental
"""


def rewards_report(
    spark: SparkSession,
    source,
    min_purchases=1,
    min_amount="5.00",
    as_of: str = "2025-01-01",
) -> DataFrame:
    """Renters whose payments in the calendar month three months before ``as_of`` exceed both
    ``min_purchases`` (count) and ``min_amount`` (sum), strictly.

    A threshold of exactly zero is rejected; other values, negative ones included, are accepted.
    """
    if float(min_purchases) == 0:
        raise ValueError("min_purchases must not be zero")
    if float(min_amount) == 0:
        raise ValueError("min_amount must not be zero")
    day = datetime.date.fromisoformat(as_of[:10])
    months = day.year * 12 + day.month - 1 - 3
    start = datetime.date(months // 12, months % 12 + 1, 1)
    end = datetime.date((months + 1) // 12, (months + 1) % 12 + 1, 1)
    cat = catalog(spark, source)
    in_month = cat.payment.filter(
        (F.col("payment_date") >= instant(start)) & (F.col("payment_date") < instant(end))
    )
    qualifying = (
        in_month.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .filter(
            (F.col("n") > F.lit(min_purchases))
            & (F.col("total") > F.lit(min_amount).cast("decimal(20,2)"))
        )
    )
    return cat.renter.join(qualifying, "customer_id", "left_semi").select(
        "customer_id", "store_id", "first_name", "last_name", "email", "address_id",
        "activebool", "create_date", "active", "last_update",
    )


REWARDS_REPORT_SQL = """
WITH q AS (
  SELECT customer_id FROM payment
  WHERE payment_date >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
    AND payment_date < TIMESTAMPTZ '2024-11-01 00:00:00+00'
  GROUP BY customer_id HAVING count(*) > 1 AND sum(amount) > 5.00)
SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool,
  create_date, active, last_update
FROM renter WHERE customer_id IN (SELECT customer_id FROM q)
"""


def store_stock_summary(spark: SparkSession, source) -> DataFrame:
    """Per store and film: copies owned, copies in and copies out."""
    cat = catalog(spark, source)
    out = open_copies(spark, cat).withColumn("_out", F.lit(1))
    return (
        cat.inventory.select("store_id", "film_id", "inventory_id")
        .join(out, "inventory_id", "left")
        .groupBy("store_id", "film_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("_out").isNull()).alias("in_stock"),
            F.count("_out").alias("out"),
        )
    )


STORE_STOCK_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL)
SELECT i.store_id, i.film_id, count(*)::BIGINT AS copies,
  count(*) FILTER (WHERE o.inventory_id IS NULL)::BIGINT AS in_stock,
  count(o.inventory_id)::BIGINT AS out
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
GROUP BY i.store_id, i.film_id
"""


def overdue_late_fees(spark: SparkSession, source, as_of: str = AS_OF, fee_per_day="1.00") -> DataFrame:
    """Rentals begun before ``as_of`` and kept past their film's rental period, with the fee.

    Days run to the return, or to ``as_of`` when the rental is open or returned after it.
    """
    cat = catalog(spark, source)
    t = instant(as_of)
    durations = cat.inventory.select("inventory_id", "film_id").join(
        cat.film.select("film_id", "rental_duration"), "film_id"
    )
    rentals = cat.rentals(
        "customer_id", "inventory_id", "rental_date", "return_date", where=F.col("rental_date") < t
    )
    is_open = F.col("return_date").isNull() | (F.col("return_date") > t)
    end = F.when(is_open, t).otherwise(F.col("return_date"))
    days_late = whole_days_between(F.col("rental_date"), end) - F.col("rental_duration")
    return (
        rentals.join(durations, "inventory_id")
        .select("rental_id", "customer_id", is_open.alias("open"), days_late.cast("bigint").alias("days_late"))
        .filter(F.col("days_late") > 0)
        .withColumn(
            "late_fee",
            (F.col("days_late").cast("decimal(20,0)") * F.lit(fee_per_day).cast("decimal(10,2)")).cast(
                "decimal(20,2)"
            ),
        )
    )


OVERDUE_LATE_FEES_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date
           FROM rental WHERE rental_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
d AS (
  SELECT r.rental_id, r.customer_id,
    (r.return_date IS NULL OR r.return_date > TIMESTAMPTZ '2025-01-01 00:00:00+00') AS open,
    f.rental_duration,
    r.rental_date, r.return_date
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id),
e AS (
  SELECT rental_id, customer_id, open,
    (floor((epoch_us(CASE WHEN open THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE return_date END)
            - epoch_us(rental_date)) / 86400000000.0) - rental_duration)::BIGINT AS days_late
  FROM d)
SELECT rental_id, customer_id, open, days_late, (days_late * 1.00)::DECIMAL(20,2) AS late_fee
FROM e WHERE days_late > 0
"""


STAFF_LARGE_PAYMENTS_SQL = """
SELECT staff_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS total
FROM payment
WHERE amount >= {least}
GROUP BY staff_id
"""


def staff_large_payments(spark: SparkSession, source, least: str = "5.00") -> DataFrame:
    """Per staff member, how many payments of at least ``least`` they took and their sum.

    The question is kept as SQL text with ``least`` bound as a parameter.
    """
    text = STAFF_LARGE_PAYMENTS_SQL.format(least="CAST(:least AS DECIMAL(5, 2))")
    return named_query(spark, text, {"payment": catalog(spark, source).payment}, least=least)


def customer_rental_summary(spark: SparkSession, source) -> DataFrame:
    """Per renter: rentals, open rentals, hours rented, amount paid and last rental time.

    The walk-in account holds a large share of all rentals; these are plain aggregates, so
    map-side partial aggregation splits its work across all tasks.
    """
    cat = catalog(spark, source)
    r = cat.rentals("customer_id", "rental_date", "return_date")
    per_customer = r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        exact_micro_sum(micros_between("rental_date", "return_date")).alias("us"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = cat.payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return (
        cat.renter.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"),
            F.coalesce(F.col("us").cast("double") / F.lit(float(MICROS_PER_HOUR)), F.lit(0.0)).alias("hours"),
            F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
            "last_rental",
        )
    )


CUSTOMER_RENTAL_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date, return_date FROM rental),
a AS (
  SELECT customer_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
    sum((epoch_us(return_date) - epoch_us(rental_date))::HUGEINT) AS us,
    max(rental_date) AS last_rental
  FROM r GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS paid FROM payment GROUP BY customer_id)
SELECT c.customer_id, coalesce(a.rentals, 0)::BIGINT AS rentals,
  coalesce(a.open_rentals, 0)::BIGINT AS open_rentals,
  coalesce(a.us::DOUBLE / 3600000000.0, 0.0) AS hours,
  coalesce(p.paid, 0)::DECIMAL(20,2) AS paid, a.last_rental
FROM renter c LEFT JOIN a USING (customer_id) LEFT JOIN p USING (customer_id)
"""


def monthly_category_revenue(spark: SparkSession, source) -> DataFrame:
    """Payment totals and counts per UTC calendar month and film category.

    Payments join the de-duplicated rentals on rental_id directly (a rental has about one
    payment, so summing per rental first would only add a shuffle), then totals are summed per
    (film, month) before the category bridge is joined.
    """
    cat = catalog(spark, source)
    payments = cat.payment.select("rental_id", utc_month_start("payment_date").alias("month"), "amount")
    per_film = (
        payments.join(cat.rentals("inventory_id"), "rental_id")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", "month")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))
        .join(cat.film.select("film_id"), "film_id", "left_semi")
    )
    per_category = (
        per_film.join(cat.film_category.select("film_id", "category"), "film_id")
        .groupBy("month", "category")
        .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    )
    return per_category.select(
        "month",
        "category",
        F.col("total").cast("decimal(15,2)").alias("total"),
        F.col("payments").cast("bigint").alias("payments"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT date_trunc('month', (p.payment_date AT TIME ZONE 'UTC'))::DATE AS month, fc.category,
  sum(p.amount)::DECIMAL(15,2) AS total, count(*)::BIGINT AS payments
FROM payment p JOIN r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = i.film_id
GROUP BY 1, 2
"""


def film_distinct_renters_approx(spark: SparkSession, source, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct renters per film, from mergeable HLL sketches.

    One sketch is built per copy with map-side partial aggregation, the sketches (not the
    rentals) are joined to the inventory, and they are merged per film.  With ``lg_config_k``
    14 the relative standard error is about 0.8%.  Repeated rental rows cannot change a
    distinct count, so the rental table is not de-duplicated.
    """
    cat = catalog(spark, source)
    per_copy = cat.table("rental").groupBy("inventory_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    return (
        per_copy.join(cat.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("film_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("renters"))
    )


def customer_payment_running_totals(spark: SparkSession, source) -> DataFrame:
    """Every payment with its customer's running total in time order (payment_date, payment_id).

    The running sum goes through the distributed ordered scan with amounts as integer cents,
    so the walk-in account's long payment history is split across many tasks and stays exact.
    """
    cat = catalog(spark, source)
    payments = cat.payment.select(
        "customer_id", "payment_id", "payment_date", "amount",
        (F.col("amount") * 100).cast("long").alias("cents"),
    )
    scanned = ordered_scan(payments, ["customer_id"], ["payment_date", "payment_id"], weight="cents")
    running = ((F.col("offset") + F.col("cents")).cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")
    return scanned.select("customer_id", "payment_id", "payment_date", "amount", running.alias("running_total"))


CUSTOMER_PAYMENT_RUNNING_TOTALS_SQL = """
SELECT customer_id, payment_id, payment_date, amount,
  (sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,2) AS running_total
FROM payment
"""


def store_daily_rentals_out(spark: SparkSession, source) -> DataFrame:
    """Per store and UTC day: how many rentals of the store's copies were out at the end of it.

    A rental is out at the end of day D when it began before D + 1 and was not returned before
    D + 1 (open rentals stay out).  Each rental becomes two events, +1 on its first day out and
    -1 on its return day, summed per (store, day); a running sum per store over its event days
    gives the count (a return stored before the rental's day means it was never out and adds
    nothing), and days between events repeat the last count.  That window holds one row per
    event day of a store, bounded by the calendar rather than by the number of rentals.  Days
    from each store's first event to its last event are listed.
    """
    cat = catalog(spark, source)
    rentals = cat.rentals("inventory_id", "rental_date", "return_date").join(
        cat.inventory.select("inventory_id", "store_id"), "inventory_id"
    )
    start = utc_date("rental_date")
    end = utc_date("return_date")
    # A return stored on an earlier day than the rental means the rental was never out.
    rentals = rentals.filter(F.col("return_date").isNull() | (end >= start))
    events = rentals.select(
        "store_id",
        F.explode(
            F.array(
                F.struct(start.alias("day"), F.lit(1).alias("delta")),
                F.struct(end.alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).filter(F.col("e.day").isNotNull())
    per_day = events.groupBy("store_id", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    w = Window.partitionBy("store_id").orderBy("day")
    counted = per_day.select(
        "store_id",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("rentals_out"),
        F.lead("day").over(w).alias("next_day"),
    )
    # Days without events keep the count of the last event day before them.
    last_day = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    return counted.select(
        "store_id", F.explode(F.sequence("day", last_day)).alias("day"), "rentals_out"
    )


STORE_DAILY_RENTALS_OUT_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental
           WHERE return_date IS NULL
              OR (return_date AT TIME ZONE 'UTC')::DATE >= (rental_date AT TIME ZONE 'UTC')::DATE),
e AS (
  SELECT i.store_id, (r.rental_date AT TIME ZONE 'UTC')::DATE AS day, 1 AS delta
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  UNION ALL
  SELECT i.store_id, (r.return_date AT TIME ZONE 'UTC')::DATE, -1
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE r.return_date IS NOT NULL),
d AS (SELECT store_id, day, sum(delta) AS delta FROM e GROUP BY 1, 2),
s AS (SELECT store_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
days AS (SELECT store_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT days.store_id, days.day,
  (sum(coalesce(d.delta, 0)) OVER (PARTITION BY days.store_id ORDER BY days.day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS rentals_out
FROM days LEFT JOIN d USING (store_id, day)
"""
