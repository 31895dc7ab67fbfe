"""More rental jobs on hand-made tables (all values made up): summaries, late fees, store reports, vectors."""

import datetime as dt
from decimal import Decimal

import pytest

from marquee.plans import rental, stock, vectors, views
from tests.frames import T0, film, frames, rental as r, renter, ts


def test_customer_rental_summary_counts_open_and_negative_hours(spark):
    src = frames(
        spark,
        renter=[renter(1), renter(2)],
        rental=[r(1, ts(2024, 1, 1), 1, 1, ts(2024, 1, 1, 2)), r(1, ts(2024, 1, 1), 1, 1, ts(2024, 1, 1, 2)),
                r(2, ts(2024, 1, 5), 1, 1, ts(2024, 1, 4, 23)), r(3, ts(2024, 2, 1), 1, 1)],
        payment=[(1, 1, 1, 1, Decimal("1.10"), T0), (2, 1, 1, 9, Decimal("2.20"), T0)],
    )
    got = {x.customer_id: tuple(x)[1:] for x in stock.customer_rental_summary(spark, src).collect()}
    assert got[1] == (3, 1, 1.0, Decimal("3.30"), dt.datetime(2024, 2, 1))
    assert got[2] == (0, 0, 0.0, Decimal("0.00"), None)


def test_overdue_fees_measure_to_as_of_for_open_or_late_returns(spark):
    src = frames(
        spark,
        film=[film(10, duration=3)],
        inventory=[(100, 10, 1, T0)],
        rental=[
            r(1, ts(2024, 12, 20), 100, 1),  # open: 12 days to as_of, 9 late
            r(2, ts(2024, 12, 30), 100, 1, ts(2025, 2, 1)),  # returned after as_of: 2 days, not late
            r(3, ts(2024, 1, 1), 100, 1, ts(2024, 1, 4)),  # exactly on time
            r(4, ts(2024, 1, 1), 100, 1, ts(2024, 1, 5, 1)),  # 4 days: 1 late
            r(5, ts(2025, 1, 1), 100, 1),  # not before as_of
        ],
    )
    got = {x.rental_id: (x.open, x.days_late, x.late_fee) for x in stock.overdue_late_fees(spark, src).collect()}
    assert got == {1: (True, 9, Decimal("9.00")), 4: (False, 1, Decimal("1.00"))}


def test_sales_by_store_needs_a_manager(spark):
    src = frames(
        spark,
        inventory=[(100, 10, 1, T0), (101, 10, 2, T0)],
        rental=[r(1, T0, 100, 1), r(2, T0, 101, 1)],
        payment=[(1, 1, 1, 1, Decimal("2.00"), T0), (2, 1, 1, 2, Decimal("3.00"), T0)],
    )
    src["staff"] = spark.createDataFrame(
        [(1, "Ann", "Lee", 1, True, "Oslo", "Norway"), (2, "Bob", "Ray", 2, False, "Rome", "Italy")],
        "staff_id bigint, first_name string, last_name string, store_id int, is_manager boolean, "
        "store_city string, store_country string",
    )
    got = [tuple(x) for x in views.sales_by_store(spark, src).collect()]
    assert got == [("Oslo,Norway", "Ann Lee", Decimal("2.00"))]


def test_monthly_revenue_skips_missing_links_and_splits_months(spark):
    src = frames(
        spark,
        film=[film(10)],
        film_category=[(10, 1, "A", T0), (11, 2, "B", T0)],
        inventory=[(100, 10, 1, T0), (101, 11, 1, T0)],
        rental=[r(1, T0, 100, 1), r(2, T0, 101, 1)],
        payment=[(1, 1, 1, 1, Decimal("1.00"), ts(2024, 1, 31, 23, 59, 59)),
                 (2, 1, 1, 1, Decimal("2.00"), ts(2024, 2, 1)),
                 (3, 1, 1, 2, Decimal("4.00"), ts(2024, 2, 1)),  # film 11 has no film row
                 (4, 1, 1, 7, Decimal("8.00"), ts(2024, 2, 1))],  # no such rental
    )
    got = {(str(x.month), x.category): (x.total, x.payments) for x in
           stock.monthly_category_revenue(spark, src).collect()}
    assert got == {("2024-01-01", "A"): (Decimal("1.00"), 1), ("2024-02-01", "A"): (Decimal("2.00"), 1)}


def test_city_activity_ignores_null_active(spark):
    src = frames(spark, renter=[renter(1, "X", active=1), renter(2, "X", active=None), renter(3, "X", active=0),
                                renter(4, "Y", active=None)])
    got = [tuple(x) for x in rental.city_customer_activity(spark, src).collect()]
    assert got == [("X", 1, 1), ("Y", 0, 0)]


def test_diagonal_product_all_zero_is_zero(spark):
    src = frames(
        spark,
        film=[film(1, duration=0, length=None), film(2, duration=3, length=0), film(3, duration=7, length=8)],
        film_category=[(1, 1, "A", T0), (2, 1, "A", T0), (3, 2, "B", T0)],
    )
    got = {x.category_id: x.product for x in vectors.category_diagonal_product(spark, src).collect()}
    assert got == {1: 0, 2: 7}


def test_store_pairs_cover_every_ordered_pair(spark):
    src = frames(spark, inventory=[(100, 10, 1, T0), (101, 10, 1, T0), (102, 11, 2, T0)],
                 renter=[renter(1, store=1)], rental=[r(1, ts(2024, 1, 1), 100, 1), r(2, ts(2024, 1, 2), 102, 1)])
    src["staff"] = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 3)], "staff_id bigint, store_id int")
    pairs = {(x.left_store, x.right_store): (x.left_v, x.right_v) for x in
             vectors.store_vector_pairs(spark, src).collect()}
    assert len(pairs) == 9 and pairs[(1, 2)] == ([2, 1, 1], [1, 1, 0]) and pairs[(3, 3)] == ([0, 0, 0], [0, 0, 0])
    dist = {(x.store_i, x.store_j): x.distance for x in vectors.store_weekday_distances(spark, src).collect()}
    assert dist[(1, 1)] == 0.0 and dist[(1, 2)] == pytest.approx(2 ** 0.5) and len(dist) == 9


def test_store_daily_rentals_out_counts_end_of_day(spark):
    src = frames(
        spark,
        inventory=[(100, 10, 1, T0)],
        rental=[
            r(1, ts(2024, 1, 1, 10), 100, 1, ts(2024, 1, 3, 9)),  # out at the end of Jan 1 and 2
            r(2, ts(2024, 1, 2, 8), 100, 1, ts(2024, 1, 2, 20)),  # returned the same day: never out
            r(3, ts(2024, 1, 4, 12), 100, 1, ts(2024, 1, 2, 1)),  # stored return before rental: never out
            r(4, ts(2024, 1, 3, 5), 100, 1),  # open from Jan 3
        ],
    )
    got = {str(x.day): x.rentals_out for x in stock.store_daily_rentals_out(spark, src).collect()}
    assert got == {"2024-01-01": 1, "2024-01-02": 1, "2024-01-03": 1}


def test_renter_rental_gaps(spark):
    src = frames(
        spark,
        rental=[
            r(1, ts(2024, 1, 1), 1, 1, ts(2024, 1, 2)),
            r(2, ts(2024, 3, 1), 1, 1),  # 59 days after the return
            r(3, ts(2024, 6, 1), 1, 1, ts(2024, 6, 2)),  # previous one is still open: no gap
            r(4, ts(2024, 7, 2, 12), 1, 1),  # 30.5 days: not more than 30
        ],
    )
    got = [(x.rental_id, x.gap_days) for x in vectors.renter_rental_gaps(spark, src).collect()]
    assert got == [(2, 59)]
