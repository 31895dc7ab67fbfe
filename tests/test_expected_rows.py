"""Expected rows worked out by hand, over small made-up tables."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions.time import hours_rounded_2
from marquee.operators.maintenance import apply_key_map, stamp_updates
from marquee.plans import census, dormitory, rental, stock, views

ROOMS = "id string, name string, record_no long"
STUDENTS = "id string, name string, birthday string, sex string, room string, record_no long"
RENTAL = "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long, last_update timestamp"
T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def test_hours_round_only_at_a_half(spark):
    micros = spark.createDataFrame([(17_999_999,), (18_000_000,), (-18_000_000,), (0,)], "us long")
    assert [r[0] for r in micros.select(hours_rounded_2("us")).collect()] == [0.0, 0.01, -0.01, 0.0]


def test_customer_hours_keep_microseconds(spark):
    rows = [(1, T0, 1, 7, T0 + datetime.timedelta(microseconds=1), 1, T0)]
    tables = {
        "rental": spark.createDataFrame(rows, RENTAL),
        "payment": spark.createDataFrame([], "customer_id long, amount decimal(5,2)"),
        "renter": spark.createDataFrame([(7,)], "customer_id long"),
    }
    assert stock.customer_rental_summary(spark, tables).first().hours == 1 / 3_600_000_000


def test_rejects_of_every_delivery_are_kept(spark, tmp_path):
    target = str(tmp_path / "tables")
    students = spark.createDataFrame([], STUDENTS)
    for bad in ("x", "y", "x"):
        rooms = spark.createDataFrame([(bad, "broken", 0), ("1", "one", 1)], ROOMS)
        paths = dormitory.load_dormitory(spark, {"rooms": rooms, "students": students}, target)
    assert sorted(r.id for r in spark.read.parquet(paths["quarantine"]).collect()) == ["x", "y"]
    assert spark.read.parquet(paths["rooms"]).count() == 1


def test_exported_report_is_in_order(spark, tmp_path):
    rooms = spark.createDataFrame([(str(i), f"room {i}", i) for i in range(9)], ROOMS)
    people = [(str(10 * i + j), "name", "2000-01-01", "M", str(i), 10 * i + j) for i in range(9) for j in range(i % 5)]
    source = {"rooms": rooms, "students": spark.createDataFrame(people, STUDENTS)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in dormitory.dormitory_report_export(spark, source, str(tmp_path / "out")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == sorted(((f"room {i}", i % 5) for i in range(9)), key=lambda r: (-r[1], r[0]))


def test_an_id_of_many_digits_is_an_id(spark):
    rooms = spark.createDataFrame([("9" * 25, "long", 0), ("7", "seven", 1), ("a", "none", 2), (None, "null", 3)], ROOMS)
    assert {tuple(r) for r in dormitory.room_surrogate_keys(spark, {"rooms": rooms}).collect()} == {(2, 8, "none"), (3, 9, "null")}


def test_repeated_keys_do_not_multiply_rows(spark):
    table = spark.createDataFrame([(1, "old", T0), (2, "kept", T0)], "id long, name string, at timestamp")
    updates = spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string")
    found = stamp_updates(table, updates, "id", "at", F.lit(T0)).select("id", "name").collect()
    assert sorted(map(tuple, found)) == [(1, "b"), (2, "kept")]
    keys = spark.createDataFrame([(1, 20), (1, 10)], "old_key long, new_key long")
    assert sorted(r.id for r in apply_key_map(table, "id", keys).collect()) == [2, 10]


def test_films_and_categories(spark):
    tables = {
        "film": spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "film_id long, title string"),
        "film_category": spark.createDataFrame(
            [(1, 1, "Action"), (2, 1, "Action"), (3, 2, "Drama")], "film_id long, category_id int, category string"
        ),
        "inventory": spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "inventory_id long, film_id long"),
    }
    assert [tuple(r) for r in rental.films_per_category(spark, tables).collect()] == [("Action", 2), ("Drama", 1)]
    assert [r.title for r in rental.films_not_in_inventory(spark, tables).collect()] == ["B"]
    assert {r.category for r in views.category_title_list(spark, tables).collect()} == {"Action", "Drama"}


def test_category_and_cast_counts(spark):
    tables = {
        "film": spark.createDataFrame([(1, "ONE"), (2, "TWO"), (3, "TWO"), (4, "FOUR")], "film_id long, title string"),
        "inventory": spark.createDataFrame([(1, 1), (2, 1), (3, 4)], "inventory_id long, film_id long"),
        "film_category": spark.createDataFrame(
            [(1, "Children"), (2, "Children"), (3, "Action"), (4, "Action"), (4, "Drama"), (9, "Children")], "film_id long, category string"
        ),
        "actor": spark.createDataFrame(
            [(1, "A", "A"), (2, "B", "B"), (3, "C", "C"), (4, "D", "D")], "actor_id long, first_name string, last_name string"
        ),
        "film_actor": spark.createDataFrame(
            [(4, 1), (4, 2), (1, 1), (1, 1), (2, 2), (3, 2), (3, 9), (8, 1), (2, 3)], "actor_id long, film_id long"
        ),
    }
    assert [tuple(r) for r in rental.films_per_category(spark, tables).collect()] == [("Children", 3), ("Action", 2), ("Drama", 1)]
    assert [r.title for r in rental.films_not_in_inventory(spark, tables).collect()] == ["TWO", "TWO"]
    assert [tuple(r) for r in rental.top_actors_in_category(spark, tables).collect()] == [("D", "D", 2), ("A", "A", 1), ("B", "B", 1)]


def test_census_extremes(spark):
    schema = "age int, race string, sex string, salary string, hours_per_week int"
    people = [
        (30, "Asian-Pac-Islander", "Male", ">50K", 99),
        (61, "Asian-Pac-Islander", "Male", "<=50K", 99),
        (None, "Asian-Pac-Islander", "Male", "<=50K", 99),
        (90, "Asian-Pac-Islander", "Female", ">50K", 99),
        (95, "White", "Male", ">50K", None),
    ]
    tables = {"census": spark.createDataFrame(people, schema)}
    assert [tuple(r) for r in census.census_max_hours_stats(spark, tables).collect()] == [(99, 4, 50.0)]
    assert [tuple(r) for r in census.census_age_max_lookup(spark, tables).collect()] == [(61,)]
