"""Raw sources and named SQL on made-up files and records."""

import json

from marquee.plans import dormitory
from marquee.plans import stock
from marquee.sources.sql import named_query
from marquee.schemas import STUDENTS_RAW


def test_named_sql_binds_its_parameters(spark):
    from decimal import Decimal

    rows = [(1, Decimal("4.99")), (1, Decimal("5.00")), (1, Decimal("7.50")), (2, Decimal("0.99")), (None, Decimal("9.99"))]
    payment = spark.createDataFrame(rows, "staff_id long, amount decimal(5,2)")
    found = stock.staff_large_payments(spark, {"payment": payment}, least="5.00").collect()
    assert {tuple(r) for r in found} == {(1, 2, Decimal("12.50")), (None, 1, Decimal("9.99"))}
    text = "SELECT count(*) AS n FROM t WHERE name = :name"
    assert named_query(spark, text, {"t": spark.createDataFrame([("x' OR ''='",)], "name string")}, name="x").first().n == 0


def test_create_tables_if_absent(spark, tmp_path):
    paths = dormitory.create_dormitory_tables(spark, str(tmp_path))
    assert spark.read.parquet(paths["rooms"]).count() == 0
    assert spark.read.parquet(paths["students"]).columns == ["students_id", "name", "birthday", "sex", "room_id"]
    assert STUDENTS_RAW.names[0] == "id"


def test_omitted_columns_take_defaults(spark):
    from pyspark.sql import functions as F

    from marquee.operators.maintenance import conform_with_defaults
    from marquee.schemas import SCHEMAS

    rows = spark.createDataFrame([(1, "Ann", "Lee", "7")], "customer_id bigint, first_name string, last_name string, store_id string")
    out = conform_with_defaults(rows, SCHEMAS["renter"], {"activebool": True, "active": 1,
                                                        "create_date": F.to_date(F.lit("2025-01-01"))})
    row = out.first()
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in SCHEMAS["renter"]]
    assert (row.store_id, row.activebool, row.active, str(row.create_date), row.email) == (7, True, 1, "2025-01-01", None)


def test_json_delivery_feeds_the_report(spark, tmp_path):
    rooms = tmp_path / "rooms.json"
    students = tmp_path / "students.json"
    # Made-up dormitory records.
    rooms.write_text(json.dumps([{"id": 1, "name": "Blue"}, {"id": "2", "name": "Blue"}, {"id": 3, "name": "Red"}]))
    students.write_text(json.dumps([
        {"id": 1, "name": "Ann", "birthday": "2001-05-06T00:00:00", "sex": "F", "room": 1},
        {"id": "2", "name": "Bo", "birthday": "2002-01-01", "sex": "M", "room": "2"},
    ]))
    delivery = dormitory.json_delivery(spark, str(rooms), str(students))
    report = dormitory.dormitory_report_export(spark, delivery, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("Blue", 2), ("Red", 0)]
