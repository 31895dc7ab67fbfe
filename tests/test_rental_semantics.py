"""Rental questions on hand-made tables (all values made up): ties, nulls, duplicates and missing links."""

from decimal import Decimal

import pytest

from marquee.plans import rental, stock, vectors, views
from tests.frames import T0, film, frames, rental as r, renter, ts


def cat_rows(*pairs):
    return [(f, i, name, T0) for f, i, name in pairs]


def test_city_hours_null_total_ranks_first_and_ties_kept(spark):
    src = frames(
        spark,
        renter=[renter(1, "Port-a"), renter(2, "Port-a"), renter(3, "Bern"), renter(4, "Oslo")],
        film=[film(10), film(11), film(12)],
        inventory=[(100, 10, 1, T0), (101, 11, 1, T0), (102, 12, 1, T0)],
        film_category=cat_rows((10, 1, "Drama"), (11, 2, "Comedy"), (12, 3, "Horror")),
        rental=[
            r(1, ts(2024, 1, 1), 100, 1, ts(2024, 1, 1, 10)),
            r(2, ts(2024, 1, 1), 101, 2, ts(2024, 1, 1, 10)),
            r(3, ts(2024, 1, 1), 102, 1, None),  # open only: null total, ranks first here
            r(4, ts(2024, 1, 1), 100, 3, ts(2024, 1, 1, 1)),  # city without a or dash
            r(4, ts(2024, 1, 1), 100, 3, ts(2024, 1, 1, 1)),  # repeated delivery
        ],
    )
    got = {tuple(x) for x in rental.top_category_hours_by_city(spark, src).collect()}
    assert got == {("Port-a", "Horror", None, "city-with-dash")}


def test_city_hours_tie_kept_and_rounding_half_away(spark):
    half = ts(2024, 1, 1, 0, 0, 18)  # 18 seconds = 0.005 hours
    src = frames(
        spark,
        renter=[renter(1, "Alma")],
        film=[film(10), film(11)],
        inventory=[(100, 10, 1, T0), (101, 11, 1, T0)],
        film_category=cat_rows((10, 1, "Drama"), (11, 2, "Comedy")),
        rental=[r(1, ts(2024, 1, 1), 100, 1, half), r(2, ts(2024, 1, 1), 101, 1, half)],
    )
    got = sorted(tuple(x) for x in rental.top_category_hours_by_city(spark, src).collect())
    assert got == [("Alma", "Comedy", 0.01, "city-with-a"), ("Alma", "Drama", 0.01, "city-with-a")]


def test_title_hours_weighted_by_cast_and_null_ranks_last(spark):
    src = frames(
        spark,
        renter=[renter(1, "Abba")],
        film=[film(10, "X"), film(11, "Y"), film(12, "Z")],
        inventory=[(100, 10, 1, T0), (101, 11, 1, T0), (102, 12, 1, T0)],
        film_actor=[(1, 10, T0), (2, 10, T0), (2, 10, T0), (1, 11, T0), (1, 12, T0), (9, 12, T0)],
        actor=[(1, "A", "B", T0), (2, "C", "D", T0)],
        rental=[
            r(1, ts(2024, 1, 1), 100, 1, ts(2024, 1, 1, 2)),  # 2 h × cast 2 = 4
            r(2, ts(2024, 1, 1), 101, 1, ts(2024, 1, 1, 3)),  # 3 h × cast 1 = 3
            r(3, ts(2024, 1, 1), 102, 1, None),  # null total ranks last
        ],
    )
    got = [tuple(x) for x in rental.top_title_hours_by_city(spark, src).collect()]
    assert got == [("Abba", "X", 4.0, "city-with-a")]


def test_top_actors_tie_broken_by_id_and_rentals_deduplicated(spark):
    src = frames(
        spark,
        film=[film(10)],
        inventory=[(100, 10, 1, T0)],
        film_actor=[(3, 10, T0), (2, 10, T0), (2, 10, T0), (7, 10, T0)],
        actor=[(2, "B", "B", T0), (3, "C", "C", T0)],
        rental=[r(1, T0, 100, 1), r(1, T0, 100, 1), r(2, T0, 100, 1), r(3, T0, 999, 1)],
    )
    got = [tuple(x) for x in rental.top_actors_by_rentals(spark, src, k=1).collect()]
    assert got == [(2, "B", "B", 2)]


def test_category_revenue_counts_each_category_of_a_film(spark):
    src = frames(
        spark,
        film_category=cat_rows((10, 1, "A"), (10, 2, "B")),
        inventory=[(100, 10, 1, T0)],
        rental=[r(1, T0, 100, 1), r(1, T0, 100, 1)],
        payment=[(1, 1, 1, 1, Decimal("2.50"), T0), (2, 1, 1, 1, Decimal("1.00"), T0),
                 (3, 1, 1, 99, Decimal("5.00"), T0)],
    )
    got = {tuple(x) for x in rental.category_totals(spark, src).collect()}
    assert got == {("A", Decimal("3.50")), ("B", Decimal("3.50"))}
    top = rental.top_category_by_revenue(spark, src).collect()
    assert [tuple(x) for x in top] == [("A", Decimal("3.50"))]


def test_late_rentals_order_by_title_then_rental_id(spark):
    src = frames(
        spark,
        renter=[renter(1, first="ANN", last="LEE")],
        film=[film(10, "B"), film(11, "A")],
        inventory=[(100, 10, 1, T0), (101, 11, 1, T0)],
        rental=[r(5, T0, 100, 1), r(4, T0, 100, 1), r(6, T0, 101, 1), r(7, ts(2025, 6, 1), 101, 1),
                r(8, T0, 101, 1, ts(2024, 2, 1))],
    )
    got = [tuple(x) for x in rental.late_rentals(spark, src, k=2).collect()]
    assert got == [("LEE, ANN", "555", "A"), ("LEE, ANN", "555", "B")]


def test_stock_functions_partition_the_inventory(spark):
    src = frames(
        spark,
        inventory=[(100, 10, 1, T0), (101, 10, 1, T0), (102, 11, 2, T0)],
        rental=[r(1, ts(2024, 1, 1), 100, 7), r(2, ts(2024, 1, 2), 100, 8), r(2, ts(2024, 1, 2), 100, 8),
                r(3, ts(2024, 1, 1), 101, 9, ts(2024, 1, 3)), r(4, T0, 555, 1)],
    )
    ins = {x.inventory_id for x in stock.film_in_stock(spark, src).collect()}
    outs = {x.inventory_id for x in stock.film_not_in_stock(spark, src).collect()}
    assert ins == {101, 102} and outs == {100} and not ins & outs
    held = {x.inventory_id: x.customer_id for x in stock.inventory_held_by_customer(spark, src).collect()}
    assert held == {100: 8, 101: None, 102: None}
    one = stock.film_in_stock(spark, src, film_id=10, store_id=1).collect()
    assert [x.inventory_id for x in one] == [101]
    summary = {(x.store_id, x.film_id): (x.copies, x.in_stock, x.out)
               for x in stock.store_stock_summary(spark, src).collect()}
    assert summary == {(1, 10): (2, 1, 1), (2, 11): (1, 1, 0)}


def test_customer_balance_late_fee_boundaries(spark):
    src = frames(
        spark,
        renter=[renter(1), renter(2)],
        film=[film(10, duration=3, rate="2.00")],
        inventory=[(100, 10, 1, T0)],
        rental=[
            r(1, ts(2024, 1, 1), 100, 1, ts(2024, 1, 4)),  # exactly on time: no fee
            r(2, ts(2024, 1, 1), 100, 1, ts(2024, 1, 5, 12)),  # 4.5 days: 1 day late
            r(3, ts(2024, 1, 1), 100, 1, None),  # open: no late fee
        ],
        payment=[(1, 1, 1, 1, Decimal("1.00"), ts(2024, 1, 2)), (2, 1, 1, 2, Decimal("9.00"), ts(2026, 1, 1))],
    )
    got = {x.customer_id: x.balance for x in stock.customer_balance(spark, src).collect()}
    assert got == {1: Decimal("6.00"), 2: Decimal("0.00")}


def test_rewards_report_rejects_zero_thresholds(spark):
    src = frames(spark, renter=[renter(1)], payment=[])
    with pytest.raises(ValueError):
        stock.rewards_report(spark, src, min_purchases=0)
    with pytest.raises(ValueError):
        stock.rewards_report(spark, src, min_amount="0")


def test_rewards_report_month_three_back_and_strict_thresholds(spark):
    pays = [(i, 1, 1, i, Decimal("3.00"), ts(2024, 10, 31, 23)) for i in range(1, 3)]
    pays += [(10, 2, 1, 10, Decimal("5.00"), ts(2024, 10, 2)), (11, 2, 1, 11, Decimal("0.00"), ts(2024, 10, 3))]
    pays += [(20, 3, 1, 20, Decimal("9.00"), ts(2024, 11, 1)), (21, 3, 1, 21, Decimal("9.00"), ts(2024, 11, 1))]
    src = frames(spark, renter=[renter(1), renter(2), renter(3)], payment=pays)
    got = [x.customer_id for x in stock.rewards_report(spark, src).collect()]
    assert got == [1]


def test_film_list_capitalised_names(spark):
    src = frames(
        spark,
        film=[film(10, "T")],
        film_category=cat_rows((10, 1, "Drama")),
        film_actor=[(1, 10, T0), (2, 10, T0), (2, 10, T0)],
        actor=[(1, "mARY ann", "o'NEIL", T0), (2, "ÉLODIE", "DURAND", T0)],
    )
    got = views.film_list_capitalized(spark, src).collect()
    assert [x.actors for x in got] == ["Mary annO'neil, ÉlodieDurand"]
    plain = views.film_list(spark, src).collect()
    assert [x.actors for x in plain] == ["mARY ann o'NEIL, ÉLODIE DURAND"]


def test_actor_info_entries_and_null_without_categories(spark):
    src = frames(
        spark,
        film=[film(10, "B"), film(11, "A"), film(12, "A")],
        film_category=cat_rows((10, 1, "Drama"), (11, 1, "Drama"), (12, 2, "Action")),
        film_actor=[(1, 10, T0), (1, 11, T0), (1, 11, T0), (1, 12, T0)],
        actor=[(1, "A", "B", T0), (2, "C", "D", T0)],
    )
    got = {x.actor_id: x.film_info for x in views.actor_info(spark, src).collect()}
    assert got == {1: "Action: A, Drama: A, B", 2: None}


def test_multiset_equality_counts_repeats(spark):
    src = frames(
        spark,
        rental=[r(1, T0, 1, 1), r(2, T0, 1, 1), r(2, T0, 1, 1), r(4, T0, 1, 1), r(5, T0, 1, 2)],
        payment=[(1, 1, 1, 4, Decimal(1), T0), (2, 1, 1, 2, Decimal(1), T0), (3, 1, 1, 1, Decimal(1), T0),
                 (4, 2, 1, 5, Decimal(1), T0), (5, 2, 1, 5, Decimal(1), T0), (6, 3, 1, 9, Decimal(1), T0)],
    )
    got = {x.customer_id: x.equal for x in vectors.rentals_paid_multiset_equal(spark, src).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_declared_unique_rentals_skip_dedup_with_same_answer(spark, sf001):
    from marquee.catalog import Catalog

    clean = spark.read.parquet(f"{sf001}/rental.parquet").dropDuplicates(["rental_id"])
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in
              ("renter", "inventory", "film", "film_category", "film_actor", "actor", "payment")}
    declared = Catalog(spark, {**tables, "rental": clean}, unique_rentals=True)
    for query in (rental.top_category_hours_by_city, rental.top_actors_by_rentals, stock.customer_balance):
        fast = query(spark, declared)
        plan = fast._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(tuple, fast.collect()), key=repr) == sorted(
            map(tuple, query(spark, sf001).collect()), key=repr)
        assert plan.count("Aggregate [rental_id") <= 1
