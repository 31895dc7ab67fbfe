"""Returns, households, cohorts, stored statements and room histories on small hand-made tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee import session
from marquee.operators.graph import components
from marquee.plans import customers, dormitory, returns
from marquee.sources.sql import Statements, attach_schema
from marquee.streaming import returns as return_stream
from tests.frames import INVENTORY, PAYMENT, RENTAL, T0, film, frames, rental, renter, ts

RETURN = "return_id bigint, rental_id bigint, return_date timestamp, staff_id bigint, last_update timestamp"
STAFF = "staff_id bigint, first_name string"


def tables(spark, rental_return=(), **more):
    return frames(spark, **more) | {"rental_return": spark.createDataFrame([(*x, 1, T0) for x in rental_return], RETURN)}


def hour(day, h=0):
    return ts(2024, 1, day, h)


def stockouts(spark, rentals, rental_return=(), copies=(1, 2)):
    source = tables(
        spark, rental=rentals, inventory=[(c, 10, 1, T0) for c in copies] + [(99, 11, 1, T0)], rental_return=rental_return
    )
    return {(r.film_id, r.copies, r.hours, r.stretches) for r in returns.film_stockout_hours(spark, source).collect()}


def test_stockouts_count_moments_when_every_copy_is_out(spark):
    one = [rental(1, hour(1), 1, 1, hour(1, 10)), rental(2, hour(1, 4), 2, 1, hour(1, 8))]
    assert stockouts(spark, one) == {(10, 2, 4.0, 1)}
    overlapping = [*one, rental(3, hour(1, 6), 2, 1, hour(1, 9)), rental(3, hour(1, 6), 2, 1, hour(1, 9))]
    assert stockouts(spark, overlapping) == {(10, 2, 5.0, 1)}
    touching = [*one, rental(3, hour(1, 8), 2, 1, hour(1, 9))]
    assert stockouts(spark, touching) == {(10, 2, 5.0, 1)}
    # The copies change hands at one moment: copy 1 comes back as copy 2 leaves, so both are never out together there.
    apart = [*one, rental(3, hour(1, 9), 2, 1, hour(1, 12)), rental(4, hour(1, 11), 1, 1, hour(1, 12))]
    assert stockouts(spark, apart) == {(10, 2, 6.0, 3)}


def test_stockouts_of_open_and_odd_rentals(spark):
    still_out = [rental(1, ts(2024, 12, 31), 1, 1), rental(2, ts(2024, 12, 30), 2, 1)]
    assert stockouts(spark, still_out) == {(10, 2, 24.0, 1)}
    later = [(1, 1, ts(2024, 12, 31, 6)), (2, 1, ts(2024, 12, 31, 3))]
    assert stockouts(spark, still_out, later) == {(10, 2, 3.0, 1)}
    backwards = [rental(1, hour(2), 1, 1, hour(1)), rental(2, hour(1), 2, 1, hour(3))]
    assert stockouts(spark, backwards) == set()
    assert stockouts(spark, still_out, copies=(1, 2, 3)) == set()
    assert stockouts(spark, [rental(1, hour(1), 1, 1, hour(2)), rental(2, hour(3), 7, 1)], copies=(1,)) == {(10, 1, 24.0, 1)}


def test_stockouts_of_more_rentals_use_more_partitions(spark, monkeypatch):
    """30 rentals, at most two in a partition."""
    key, seen, scan = "spark.sql.shuffle.partitions", [], returns.ordered_scan
    before = spark.conf.get(key)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 2, raising=False)
    monkeypatch.setattr(returns, "ordered_scan", lambda *a, **b: seen.append(int(spark.conf.get(key))) or scan(*a, **b))
    rentals = [rental(i, hour(1 + i // 2), 1 + i % 2, 1, hour(1 + i // 2, 3)) for i in range(30)]
    assert stockouts(spark, rentals) == {(10, 2, 45.0, 15)}
    assert seen == [15, 15] and spark.conf.get(key) == before


def test_stockouts_sort_and_scan_their_changes_once(spark, monkeypatch):
    seen, scan = [], returns.ordered_scan
    monkeypatch.setattr(returns, "ordered_scan", lambda *a, **b: seen.append(scan(*a, **b)) or seen[-1])
    assert stockouts(spark, [rental(1, hour(1), 1, 1, hour(2)), rental(2, hour(1), 2, 1, hour(2))]) == {(10, 2, 24.0, 1)}
    assert seen[0]._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_reconciliation_lists_what_differs(spark):
    rentals = [
        rental(1, hour(1), 1, 5, hour(4)),  # on time, paid
        rental(2, hour(1), 1, 5, hour(6, 12)),  # two days late, only the rate paid
        rental(3, hour(1), 1, 5),  # returned later, one day late
        rental(4, hour(1), 77, 6, hour(2)),  # unknown copy
        rental(5, hour(1), 1, 6),  # still out
    ]
    pay = [(i, 5, 1, r, Decimal(a), T0) for i, (r, a) in enumerate([(1, "0.99"), (2, "0.99"), (3, "1.00"), (3, "0.99"), (8, "2.00"), (5, "0.99")])]
    source = tables(spark, rental=rentals, film=[film(10)], inventory=[(1, 10, 1, T0)], payment=pay, rental_return=[(1, 3, hour(5))])
    found = {tuple(r) for r in returns.rental_payment_reconciliation(spark, source).collect()}
    assert found == {
        (2, 5, Decimal("2.99"), Decimal("0.99"), 1), (4, 6, None, Decimal("0.00"), 0), (8, None, None, Decimal("2.00"), 1),
    }


def test_returns_close_rentals_once(spark, tmp_path):
    rentals = [rental(1, hour(1), 1, 1), rental(1, hour(1), 1, 1), rental(2, hour(1), 2, 1, hour(2)), rental(3, hour(1), 3, 1)]
    late = [(1, 1, hour(5)), (2, 1, hour(4)), (3, 1, hour(4)), (3, 1, hour(4)), (4, 2, hour(3)), (5, 9, hour(3))]
    source = tables(spark, rental=rentals, rental_return=late)
    paths = returns.merge_returns(spark, source, str(tmp_path / "first"), "2026-01-01T00:00:00Z")
    merged = spark.read.parquet(paths["rental"])
    now = dt.datetime(2026, 1, 1)
    utc = [(r.rental_id, r.back, r.stamp) for r in merged.select(
        "rental_id", F.date_format("return_date", "d").alias("back"), F.date_format("last_update", "yyyy").alias("stamp")).collect()]
    assert sorted(utc, key=str) == [(1, "4", str(now.year)), (2, "2", "2024"), (3, None, "2024")]
    aside = sorted((r.return_id, r.reason) for r in spark.read.parquet(paths["unapplied_returns"]).collect())
    assert aside == [(1, "already returned"), (3, "already returned"), (4, "already returned"), (5, "unknown rental")]
    again = returns.merge_returns(spark, source | {"rental": merged}, str(tmp_path / "again"), "2027-01-01T00:00:00Z")
    assert sorted(map(str, spark.read.parquet(again["rental"]).collect())) == sorted(map(str, merged.collect()))
    assert spark.read.parquet(again["unapplied_returns"]).count() == 5


def test_components_of_long_chains_and_large_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)]
    links = chain[::-1] + star + [(1100, 3), (50, 50)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(1000, 1200)]} | {50: 50}
    assert found == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_households_join_over_any_kind_of_link(spark):
    def account(i, address, email=None, phone=""):
        row = list(renter(i))
        row[4], row[8], row[16] = email, address, phone
        return tuple(row)

    people = [
        account(1, 1, " A@x.example ", "(12) 3"), account(2, 2, "a@X.example"), account(3, 2, "  ", "none"), account(4, 4, "", "1-2-3"),
        account(5, 5, None, "٣"), account(6, 6, "", "none"),
    ]
    found = {tuple(r) for r in customers.renter_households(spark, frames(spark, renter=people)).collect()}
    assert found == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (6, 6, 1)}


def test_cohorts_add_up_to_all_customers(spark, sf001):
    found = customers.customer_retention_cohorts(spark, sf001).collect()
    first = [r for r in found if r.months_later == 0]
    everyone = spark.read.parquet(f"{sf001}/rental.parquet").select("customer_id").distinct().count()
    assert sum(r.customers for r in first) == everyone and all(r.share == 1 for r in first)
    assert all(0 < r.share <= 1 and r.months_later >= 0 for r in found)


def test_statement_runs_on_any_schema_and_periods_add_up(spark, tmp_path):
    for name, amounts in (("this_year", ["1.00", "2.00", "4.00"]), ("archive", ["8.00"])):
        pay = [(i, 1, 1, 1, Decimal(a), ts(2024, 1 + i, 1)) for i, a in enumerate(amounts)]
        spark.createDataFrame(pay, PAYMENT).write.parquet(str(tmp_path / name / "payment.parquet"))
        spark.createDataFrame([(1, "ANN"), (2, "BO")], STAFF).write.parquet(str(tmp_path / name / "staff.parquet"))
        attach_schema(spark, f"test_{name}", str(tmp_path / name), ["staff", "payment"])

    def takings(schema, start, end):
        rows = Statements().run(spark, "staff_takings", schema, period_start=start, period_end=end).collect()
        return {r.staff_id: (r.payments, r.total) for r in rows}

    january, february, april = (dt.datetime(2024, m, 1) for m in (1, 2, 4))
    whole = takings("test_this_year", january, april)
    assert whole == {1: (3, Decimal("7.00")), 2: (0, Decimal("0.00"))}
    parts = takings("test_this_year", january, february), takings("test_this_year", february, april)
    assert {s: tuple(map(sum, zip(*(p[s] for p in parts)))) for s in whole} == whole
    assert takings("test_archive", january, april)[1] == (1, Decimal("8.00"))


def test_statements_are_found_by_name_and_take_all_their_values(spark, tmp_path):
    (tmp_path / "one.sql").write_text("SELECT :a AS a -- not :b\n, ':c' AS c")
    own = Statements(tmp_path)
    assert own.names() == ["one"]
    assert tuple(own.run(spark, "one", "default", a="x' OR 1=1").first()) == ("x' OR 1=1", ":c")
    with pytest.raises(KeyError, match="two"):
        own.run(spark, "two", "default")
    for values in ({}, {"a": 1, "b": 2}):
        with pytest.raises(ValueError):
            own.run(spark, "one", "default", **values)


def test_room_history_is_the_same_in_portions(spark, tmp_path):
    rooms = spark.createDataFrame([("1", "A", 1), ("02", "B", 2), ("x", "C", 3)], "id string, name string, record_no bigint")
    records = [("7", "1"), ("7", "01"), ("8", "2"), ("7", "2"), ("7", "9"), ("7", "2"), ("7", "1"), ("n/a", "1"), ("8", "2"), ("7", None)]
    rows = [(i, None, None, None, room, n) for n, (i, room) in enumerate(records, 1)]

    def delivery(part):
        return {"rooms": rooms, "students": spark.createDataFrame(part, "id string, name string, birthday string, sex string, room string, record_no bigint")}

    want = {(7, 1, 1, 4), (7, 2, 4, 7), (7, 1, 7, None), (8, 2, 3, None)}
    assert {tuple(r) for r in dormitory.student_room_history(spark, delivery(rows), str(tmp_path / "whole")).collect()} == want
    target = str(tmp_path / "parts")
    for part in (rows[:2], rows[2:6], rows[2:6], rows[:2], rows[6:], rows):
        dormitory.add_to_room_history(spark, delivery(part), target)
    found = dormitory.read_room_history(spark, target).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("order", ["rrRR", "RRrr", "rRrR"])
def test_late_returns_correct_what_was_reported(spark, tmp_path, order):
    landing, back, log, check = (str(tmp_path / n) for n in ("rentals", "returns", "log", "check"))
    rentals = iter([[rental(1, hour(1), 10, 1), rental(2, hour(1), 10, 1, hour(2))], [rental(3, hour(3), 10, 2), rental(1, hour(1), 10, 1), rental(4, hour(1), 11, 1)]])
    later = iter([[(1, 1, hour(4), 1, T0), (2, 9, hour(4), 1, T0)], [(3, 1, hour(6), 1, T0), (1, 1, hour(4), 1, T0), (4, 4, hour(5), 1, T0)]])
    spark.createDataFrame([], RENTAL).write.parquet(landing)
    spark.createDataFrame([], RETURN).write.parquet(back)
    reported = []
    for kind in order:  # the stream stops after every delivery and starts again
        rows, schema, folder = (next(rentals), RENTAL, landing) if kind == "r" else (next(later), RETURN, back)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        return_stream.start_open_rentals(spark, landing, back, log, check, partitions=2).awaitTermination()
        reported.append({r.inventory_id: (r.late_returns, r.still_out) for r in return_stream.read_copies(spark, log).collect()})
    if order == "rrRR":
        assert reported[0] == {10: (0, True)} and reported[1] == {10: (0, True), 11: (0, True)}
        assert reported[2] == {10: (1, True), 11: (0, True)}
    found = {(r.inventory_id, r.late_returns, r.last, r.still_out) for r in
             return_stream.read_late_returns(spark, log).withColumn("last", F.date_format("last_return", "d")).collect()}
    assert found == {(10, 1, "6", True), (11, 1, "5", False)}
