"""Dormitory loading, reports and exports on hand-made records (all made up for the tests)."""

import glob
import os

import pytest

from marquee.plans import dormitory

ROOMS = "id string, name string, record_no bigint"
STUDENTS = "id string, name string, birthday string, sex string, room string, record_no bigint"


@pytest.fixture
def delivery(spark):
    rooms = spark.createDataFrame(
        [(" 001", "Ноль <&>", 1), ("2", "Blue", 2), ("x9", "Bad", 3), ("1", "Later", 4), ("3", "Blue", 5),
         ("4", None, 6), ("10", "Ten", 7)],
        ROOMS,
    )
    students = spark.createDataFrame(
        [
            ("7", "Ann", "2000-02-29", "F", "1", 1),
            ("007", "Ann again", "2001-01-01", "F", "2", 2),  # repeated id: first record wins
            ("8", "Bob", "2000-01-01T00:00:00", "M", " 2", 3),
            ("9", "Cy", "2001-02-30", "M", "2", 4),  # impossible date
            ("n/a", "Dee", None, "F", "2", 5),
            ("10", "E" * 51, None, "F", "2", 6),
            ("11", "Fay", None, None, "99", 7),  # unknown room
            ("12", "Gus", None, "MM", "3", 8),
            ("13", "Hal", "1990-06-01", "M", "3", 9),
            ("14", None, None, None, "10", 10),
            ("15", "Ivy", None, "", "10", 11),  # empty sex is not one character
        ],
        STUDENTS,
    )
    return {"rooms": rooms, "students": students}


def test_load_keeps_first_records_and_quarantines(spark, delivery, tmp_path):
    target = str(tmp_path / "dorm")
    got = {x.students_id: (x.name, str(x.birthday), x.room_id) for x in
           dormitory.dormitory_load(spark, delivery, target).collect()}
    assert got == {7: ("Ann", "2000-02-29", 1), 8: ("Bob", "2000-01-01", 2), 13: ("Hal", "1990-06-01", 3),
                   14: (None, "None", 10)}
    rooms = {x.rooms_id: x.name for x in spark.read.parquet(f"{target}/rooms").collect()}
    assert rooms == {1: "Ноль <&>", 2: "Blue", 3: "Blue", 4: None, 10: "Ten"}
    reasons = {(x.source, x.record_no): x.reason for x in spark.read.parquet(f"{target}/quarantine").collect()}
    assert reasons[("students", 4)] == "invalid birthday"
    assert reasons[("students", 7)] == "unknown room"
    assert reasons[("rooms", 3)] == "id is not a number"
    assert reasons[("students", 11)] == "sex is not one character"
    # A repeated run changes nothing.
    again = dormitory.dormitory_load(spark, delivery, target)
    assert again.count() == 4
    assert spark.read.parquet(f"{target}/quarantine").count() == len(reasons)


def test_occupancy_merges_names_and_counts_empty_rooms(spark, delivery):
    got = [tuple(x) for x in dormitory.room_occupancy(spark, delivery).collect()]
    assert got[0] == ("Blue", 2)
    assert set(got) == {("Blue", 2), ("Ноль <&>", 1), ("Ten", 1), (None, 0)}


def test_ages_use_completed_years(spark, delivery):
    got = {x.name: x.avg_age for x in dormitory.rooms_lowest_avg_age(spark, delivery, as_of="2025-02-28").collect()}
    assert got["Ноль <&>"] == 24.0 and got["Ten"] is None
    widest = [tuple(x) for x in dormitory.rooms_widest_age_range(spark, delivery).collect()]
    assert widest[0] == ("Ten", None)


def test_report_export_json_and_xml(spark, delivery, tmp_path):
    target = str(tmp_path / "report")
    back = dormitory.dormitory_report_export(spark, delivery, target)
    assert {tuple(x) for x in back.collect()} == {("Blue", 2), ("Ноль <&>", 1), ("Ten", 1), (None, 0)}
    json_text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{target}/report.json/part-*"))
    assert '"name":null' in json_text and "Ноль <&>" in json_text
    xml_parts = [open(f, encoding="utf-8").read() for f in glob.glob(f"{target}/report.xml/part-*")]
    xml_text = "".join(xml_parts)
    assert "<name>None</name>" in xml_text and "&lt;&amp;" in xml_text
    assert all(p.startswith("<?xml") and "<Report>" in p for p in xml_parts if "<Row>" in p)
    with pytest.raises(ValueError):
        dormitory.dormitory_report_export(spark, delivery, str(tmp_path / "other"), formats=("csv",))
    assert not os.path.exists(tmp_path / "other")


def test_surrogate_keys_continue_after_largest_id(spark):
    rooms = spark.createDataFrame([("5", "a", 1), ("x", "b", 3), ("", "c", 2), (" 12 ", "d", 4)], ROOMS)
    got = [tuple(x) for x in dormitory.room_surrogate_keys(spark, {"rooms": rooms}).orderBy("record_no").collect()]
    assert got == [(2, 13, "c"), (3, 14, "b")]


def test_delete_rooms_clears_student_rooms(spark, delivery, tmp_path):
    rooms, students = dormitory.accepted_tables(spark, delivery)
    deleted = rooms.filter("rooms_id % 10 = 0").select("rooms_id")
    out = {x.students_id: x.room_id for x in
           dormitory.delete_rooms(spark, rooms, students, deleted, str(tmp_path / "d")).collect()}
    assert out == {7: 1, 8: 2, 13: 3, 14: None}
    assert {x.rooms_id for x in spark.read.parquet(str(tmp_path / "d" / "rooms")).collect()} == {1, 2, 3, 4}
