"""Rentals together with the returns that were delivered after them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, catalog
from marquee.functions.time import MICROS_PER_HOUR, instant, whole_days_between
from marquee.operators.sequence import ordered_scan
from marquee.session import fresh_dir, kept, shuffles_for

AS_OF = "2025-01-01T00:00:00Z"


def returned_rentals(cat: Catalog, *columns: str) -> DataFrame:
    """One row per rental with ``columns`` and ``returned``: its return_date or else the earliest return delivered later."""
    later = cat.rental_return.groupBy("rental_id").agg(F.min("return_date").alias("later"))
    rentals = cat.rentals(*columns, "return_date").join(later, "rental_id", "left")
    return rentals.select("rental_id", *columns, F.coalesce("return_date", "later").alias("returned"))


def _changes(events: DataFrame, *group: str) -> DataFrame:
    """``events`` (group, at, change) with at most one row per moment and no zero changes."""
    return events.groupBy(*group, "at").agg(F.sum("change").alias("change")).filter("change != 0")


def _running(changes: DataFrame, *group: str) -> DataFrame:
    """``changes`` and for each what was out before it (``offset``) and since when (``prev``)."""
    return ordered_scan(changes, group, ["at"], value="at", weight="change", runs=False)


def film_stockout_hours(spark: SparkSession, source, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """Per store and film, how long all copies were out at once until ``as_of``, and in how many unbroken stretches.

    Rentals become changes in the number of rentals that hold a copy.  A copy is out while that is above zero, so
    overlapping rentals count once; the same sum over the copies of a film says when none was left.  Both sums
    are ordered scans, which split a much rented film over many tasks.  The changes are computed once for all passes
    of a scan, and the result is written to ``target``.
    """
    cat = catalog(spark, source)
    target = target or fresh_dir(spark, "stockouts")
    end = F.least(F.coalesce("returned", instant(as_of)), instant(as_of))
    rentals = returned_rentals(cat, "inventory_id", "rental_date").select("inventory_id", F.col("rental_date").alias("start"), end.alias("end"))
    copies = cat.inventory.select("inventory_id", "store_id", "film_id")
    owned = copies.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    rented = rentals.filter("start < end").join(copies, "inventory_id").select("store_id", "film_id", "inventory_id", changes.alias("e"))
    film, copy = ("store_id", "film_id"), ("store_id", "film_id", "inventory_id")
    with shuffles_for(spark, cat.rental.count()), kept(_changes(rented.select(*copy, "e.*"), *copy)) as of_copies:
        out, back = F.col("offset") == 0, F.col("offset") + F.col("change") == 0
        moves = _running(of_copies, *copy).filter(out | back).select(*film, "at", F.when(out, 1).otherwise(-1).alias("change"))
        with kept(_changes(moves, *film)) as of_films:
            micros = F.unix_micros("at") - F.unix_micros("prev")
            by_number_out = _running(of_films, *film).groupBy(*film, F.col("offset").alias("copies")).agg(
                (F.sum(micros) / MICROS_PER_HOUR).alias("hours"), F.count("*").alias("stretches")
            )
            stockouts = by_number_out.join(owned, [*film, "copies"], "left_semi")
            stockouts.select(*film, "copies", "hours", "stretches").write.parquet(target)
    return spark.read.schema(stockouts.schema).parquet(target)


def rental_payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Every rental where what was paid differs from what was due, or where that is unknown.

    Due are the film's rate and 1.00 for each whole day late.  A rental_id with payments but no rental, copy or
    film has no due.
    """
    cat = catalog(spark, source)
    films = cat.film.select("film_id", "rental_rate", "rental_duration")
    late = whole_days_between("rental_date", "returned") - F.col("rental_duration")
    due = (F.col("rental_rate") + F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)).cast("decimal(10,0)")).cast("decimal(20,2)")
    owed = (
        returned_rentals(cat, "customer_id", "inventory_id", "rental_date")
        .join(cat.inventory.select("inventory_id", "film_id"), "inventory_id", "left").join(films, "film_id", "left")
        .select("rental_id", "customer_id", due.alias("due"))
    )
    paid = cat.payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"), F.count("*").alias("payments"))
    both = owed.join(paid, "rental_id", "full").select(
        "rental_id", "customer_id", "due", F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )
    return both.filter(F.col("due").isNull() | (F.col("due") != F.col("paid")))


def merge_returns(spark: SparkSession, source, target: str, now: str) -> dict[str, str]:
    """Close open rentals with their returns.  Writes ``rental`` (one row per rental, closed ones stamped with ``now``)
    and ``unapplied_returns`` (the other returns and why) as new tables under ``target``.

    Of several returns that fit a rental the earliest is applied.  A run on the table written here closes nothing more.
    """
    cat = catalog(spark, source)
    returns = cat.rental_return.dropDuplicates(["return_id"])
    first = returns.groupBy("rental_id").agg(F.min(F.struct("return_date", "return_id")).alias("fits"))
    columns = [c for c in cat.rental.columns if c != "rental_id"]
    rentals = cat.rentals(*columns).join(first, "rental_id", "left")
    closes = F.col("return_date").isNull() & F.col("fits").isNotNull()

    def changed(column: str) -> Column:
        new = {"return_date": F.col("fits.return_date"), "last_update": instant(now)}
        return F.when(closes, new[column]).otherwise(F.col(column)).alias(column) if column in new else F.col(column)

    paths = {name: os.path.join(target, name) for name in ("rental", "unapplied_returns")}
    rentals.select(*map(changed, cat.rental.columns)).write.parquet(paths["rental"])
    applied = F.when(closes, F.col("fits.return_id")).alias("applied")
    known = rentals.join(first.select("rental_id"), "rental_id", "left_semi").select("rental_id", applied, F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "unknown rental").when(~F.col("return_id").eqNullSafe(F.col("applied")), "already returned")
    aside = returns.join(known, "rental_id", "left").withColumn("reason", reason).filter("reason IS NOT NULL")
    aside.select(*returns.columns, "reason").write.parquet(paths["unapplied_returns"])
    return paths


def rental_return_merge(spark: SparkSession, source, target: str | None = None, now: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """The rental table after ``merge_returns``."""
    return spark.read.parquet(merge_returns(spark, source, target or fresh_dir(spark, "returns"), now)["rental"])


FILM_STOCKOUT_HOURS_SQL = """
WITH later AS (SELECT rental_id, min(return_date) AS later FROM rental_return GROUP BY rental_id),
r AS (SELECT DISTINCT rental_id, inventory_id, rental_date AS s,
        least(coalesce(return_date, later, TIMESTAMPTZ '2025-01-01 00:00:00Z'), TIMESTAMPTZ '2025-01-01 00:00:00Z') AS e
      FROM rental LEFT JOIN later USING (rental_id)),
i AS (SELECT store_id, film_id, inventory_id, s, e FROM r JOIN inventory USING (inventory_id) WHERE s < e),
n AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
points AS (SELECT store_id, film_id, s AS t FROM i UNION SELECT store_id, film_id, e FROM i),
segments AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM points),
full_ones AS (
  SELECT g.store_id, g.film_id, g.t, g.u, n.copies
  FROM segments g JOIN n USING (store_id, film_id)
  JOIN i ON i.store_id = g.store_id AND i.film_id = g.film_id AND i.s <= g.t AND i.e >= g.u
  GROUP BY ALL HAVING count(DISTINCT i.inventory_id) = n.copies),
marked AS (SELECT *, coalesce(lag(u) OVER (PARTITION BY store_id, film_id ORDER BY t) <> t, true) AS opens FROM full_ones)
SELECT store_id, film_id, copies, sum(epoch_us(u) - epoch_us(t)) / 3600000000.0 AS hours, count(*) FILTER (opens) AS stretches
FROM marked GROUP BY ALL
"""

RENTAL_PAYMENT_RECONCILIATION_SQL = """
WITH later AS (SELECT rental_id, min(return_date) AS later FROM rental_return GROUP BY rental_id),
r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, coalesce(return_date, later) AS back
      FROM rental LEFT JOIN later USING (rental_id)),
owed AS (SELECT rental_id, customer_id, rental_rate + greatest(0, coalesce(
           floor((epoch_us(back) - epoch_us(rental_date)) / 86400000000.0)::BIGINT - rental_duration, 0)) AS due
         FROM r LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)),
paid AS (SELECT rental_id, sum(amount) AS paid, count(*) AS payments FROM payment GROUP BY rental_id)
SELECT rental_id, customer_id, due, coalesce(paid, 0) AS paid, coalesce(payments, 0) AS payments
FROM owed FULL JOIN paid USING (rental_id) WHERE due IS NULL OR due <> coalesce(paid, 0)
"""

RENTAL_RETURN_MERGE_SQL = """
WITH best AS (SELECT rental_id, arg_min(return_date, (return_date, return_id)) AS back FROM rental_return GROUP BY rental_id)
SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, coalesce(return_date, back) AS return_date, staff_id,
  CASE WHEN return_date IS NULL AND back IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00Z' ELSE last_update END AS last_update
FROM rental LEFT JOIN best USING (rental_id)
"""
