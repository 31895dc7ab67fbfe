"""The dormitory: raw room and student records → typed tables → room reports → JSON/XML files.

Records arrive as text in delivery order (``record_no``).  Loading validates them, keeps the
first record per id, quarantines the rest with a reason, and appends only ids not yet stored, so
loading the same delivery twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.time import day, whole_years
from marquee.operators.maintenance import (
    assign_surrogate_keys,
    create_table_if_absent,
    delete_set_null,
    first_per_key,
    insert_if_absent,
    read_if_exists,
)
from marquee.session import fresh_dir, kept
from marquee.sources.raw import ROOMS_RAW, STUDENTS_RAW, read_declared, read_json_records
from marquee.sources.reports import export_report

AS_OF = "2025-01-01"
MAX_NAME_LENGTH = 50
DIGITS = r"^[0-9]+$"
BIRTHDAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$"

ROOMS_SCHEMA = T.StructType([T.StructField("rooms_id", T.LongType()), T.StructField("name", T.StringType())])
STUDENTS_SCHEMA = T.StructType(
    [
        T.StructField("students_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("room_id", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("delivery", T.LongType()),
    ]
)


def numeric_id(text: str) -> Column:
    """The number in an id text trimmed of spaces, or null unless it is all ASCII digits."""
    t = F.trim(F.col(text))
    return F.when(t.rlike(DIGITS), F.expr(f"try_cast(trim(`{text}`) AS BIGINT)"))


def _birthday(text: str) -> Column:
    t = F.col(text)
    return F.when(t.rlike(BIRTHDAY_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def _first_record(df: DataFrame, key: str) -> DataFrame:
    """Marks ``_first`` on the record with the smallest record_no per ``key``.

    An aggregate finds each key's first record_no (partial aggregation, no per-key sort), and a
    join marks it; later records of the key stay, marked as repeats.
    """
    firsts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("record_no").alias("_first_no"))
    return df.join(firsts, key, "left").withColumn(
        "_first", F.coalesce(F.col("record_no") == F.col("_first_no"), F.lit(False))
    ).drop("_first_no")


def _rejected(marked: DataFrame, source: str) -> DataFrame:
    """The records of ``marked`` that have a reason: source, record_no, id, reason."""
    return marked.filter(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), "record_no", "id", "reason")


def classify_rooms(raw_rooms: DataFrame) -> DataFrame:
    """Room records with rooms_id as a number and the ``reason`` for which a record is rejected, else null."""
    rooms = _first_record(raw_rooms.withColumn("rooms_id", numeric_id("id")), "rooms_id")
    reason = (
        F.when(F.col("rooms_id").isNull(), F.lit("id is not a number"))
        .when(~F.col("_first"), F.lit("repeated id"))
    )
    return rooms.withColumn("reason", reason)


def accept_rooms(raw_rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rooms (rooms_id, name), rejected records (source, record_no, id, reason))."""
    marked = classify_rooms(raw_rooms)
    return marked.filter("reason IS NULL").select("rooms_id", "name"), _rejected(marked, "rooms")


def _typed_students(raw_students: DataFrame) -> DataFrame:
    """Student records with their ids as numbers and ``bday``, the birthday as a date."""
    numbered = raw_students.withColumn("students_id", numeric_id("id")).withColumn("room_id", numeric_id("room"))
    return numbered.withColumn("bday", _birthday("birthday"))


def _broken_rule() -> Column:
    """The rule that a typed student record breaks by its own values, or null."""
    return (
        F.when(F.col("birthday").isNotNull() & F.col("bday").isNull(), F.lit("invalid birthday"))
        .when(F.length("name") > MAX_NAME_LENGTH, F.lit("name too long"))
        .when(F.length("sex") != 1, F.lit("sex is not one character"))
    )


def classify_students(raw_students: DataFrame, room_ids: DataFrame) -> DataFrame:
    """Typed student records with the ``reason`` for which a record is rejected, else null, given the accepted
    ``room_ids`` (column rooms_id)."""
    s = _first_record(_typed_students(raw_students), "students_id")
    known = room_ids.select(F.col("rooms_id").alias("_room")).distinct().withColumn("_known", F.lit(True))
    s = s.join(known, s["room_id"] == known["_room"], "left")
    reason = (
        F.when(F.col("students_id").isNull(), F.lit("id is not a number"))
        .when(~F.col("_first"), F.lit("repeated id"))
        .when(F.col("room_id").isNull(), F.lit("room is not a number"))
        .when(F.col("_known").isNull(), F.lit("unknown room"))
        .otherwise(_broken_rule())
    )
    return s.withColumn("reason", reason)


def json_delivery(spark: SparkSession, rooms_path: str, students_path: str) -> dict[str, DataFrame]:
    """Raw rooms and students from JSON arrays (ids as numbers or text), usable as ``source``
    of every dormitory job; ``record_no`` follows file order."""
    return {
        "rooms": read_json_records(spark, rooms_path, ROOMS_RAW),
        "students": read_json_records(spark, students_path, STUDENTS_RAW),
    }


def residents(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """(accepted rooms, students) of a delivery for reports that join the two.

    One aggregate per table keeps the first record of each id, so each delivery is read once.  Students of unknown
    rooms are still among them: they go in the join with the rooms, which every report makes anyway.
    """
    numbered = read_declared(spark, source, "rooms", ROOMS_RAW).withColumn("rooms_id", numeric_id("id"))
    rooms = first_per_key(numbered.filter("rooms_id IS NOT NULL"), ["rooms_id"], "record_no").select("rooms_id", "name")
    typed = _typed_students(read_declared(spark, source, "students", STUDENTS_RAW)).filter("students_id IS NOT NULL")
    firsts = first_per_key(typed, ["students_id"], "record_no").filter(F.col("room_id").isNotNull() & _broken_rule().isNull())
    return rooms, firsts.select("students_id", "name", F.col("bday").alias("birthday"), "sex", "room_id")


def accepted_tables(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Accepted (rooms, students) of a delivery, without writing anything."""
    rooms, students = residents(spark, source)
    return rooms, students.join(rooms.select(F.col("rooms_id").alias("room_id")), "room_id", "left_semi").select(*students.columns)


def _of_delivery(rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """``rejected`` with ``delivery``, a checksum of all ``raw`` records it came with."""
    return rejected.crossJoin(raw.agg(F.coalesce(F.bit_xor(F.xxhash64(*raw.columns)), F.lit(0)).alias("delivery")))


def load_dormitory(spark: SparkSession, source, target: str) -> dict[str, str]:
    """Load raw rooms and students into typed tables under ``target``.

    Writes ``rooms`` (rooms_id, name), ``students`` and ``quarantine`` (rejected records with a
    reason).  Only ids not already stored are appended, and quarantine entries are keyed by
    delivery (a checksum of its records), source and record_no, so a repeated run is a no-op.
    """
    paths = {t: os.path.join(target, t) for t in ("rooms", "students", "quarantine")}
    raw_rooms = read_declared(spark, source, "rooms", ROOMS_RAW)
    raw_students = read_declared(spark, source, "students", STUDENTS_RAW)
    with kept(classify_rooms(raw_rooms)) as marked_rooms:
        rooms = marked_rooms.filter("reason IS NULL").select("rooms_id", "name")
        stored_rooms = read_if_exists(spark, paths["rooms"], ROOMS_SCHEMA)
        known_rooms = rooms.select("rooms_id").unionByName(stored_rooms.select("rooms_id"))
        with kept(classify_students(raw_students, known_rooms)) as marked_students:
            students = marked_students.filter("reason IS NULL").select(
                "students_id", "name", F.col("bday").alias("birthday"), "sex", "room_id"
            )
            # Accepted rows are already one per id, and record_no is unique per source.
            insert_if_absent(spark, rooms, ["rooms_id"], paths["rooms"], unique=True)
            insert_if_absent(spark, students, ["students_id"], paths["students"], unique=True)
            rejected = _of_delivery(_rejected(marked_rooms, "rooms"), raw_rooms).unionByName(
                _of_delivery(_rejected(marked_students, "students"), raw_students)
            )
            insert_if_absent(spark, rejected, ["delivery", "source", "record_no"], paths["quarantine"], unique=True)
    return paths


def dormitory_load(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the delivery (see ``load_dormitory``) and return the stored students table."""
    target = target or fresh_dir(spark, "dormitory")
    paths = load_dormitory(spark, source, target)
    return spark.read.schema(STUDENTS_SCHEMA).parquet(paths["students"])


_ACCEPT_SQL = """
WITH rr AS (
  SELECT CASE WHEN regexp_matches(trim(id), '^[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS rooms_id,
         name, record_no FROM rooms),
rooms_ok AS (SELECT rooms_id, arg_min(name, record_no) AS name FROM rr
             WHERE rooms_id IS NOT NULL GROUP BY rooms_id),
ss AS (
  SELECT CASE WHEN regexp_matches(trim(id), '^[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS students_id,
         CASE WHEN regexp_matches(trim(room), '^[0-9]+$') THEN TRY_CAST(trim(room) AS BIGINT) END AS room_id,
         name, birthday, sex, record_no FROM students),
first_s AS (SELECT * FROM ss WHERE students_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY students_id ORDER BY record_no) = 1),
students_ok AS (
  SELECT students_id, name,
         TRY_CAST(substring(birthday, 1, 10) AS DATE) AS birthday, sex, room_id
  FROM first_s
  WHERE room_id IN (SELECT rooms_id FROM rooms_ok)
    AND (birthday IS NULL OR (regexp_matches(birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$')
         AND TRY_CAST(substring(birthday, 1, 10) AS DATE) IS NOT NULL))
    AND (name IS NULL OR length(name) <= 50)
    AND (sex IS NULL OR length(sex) = 1))
"""

DORMITORY_LOAD_SQL = _ACCEPT_SQL + "SELECT * FROM students_ok"


def occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room name (rooms sharing a name merged; empty rooms count 0), largest first."""
    per_room = students.groupBy(F.col("room_id").alias("rooms_id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        rooms.join(per_room, "rooms_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("student_count"))
        .orderBy(F.desc("student_count"), F.asc_nulls_last("name"))
    )


def room_occupancy(spark: SparkSession, source) -> DataFrame:
    rooms, students = residents(spark, source)
    return occupancy(rooms, students)


ROOM_OCCUPANCY_SQL = _ACCEPT_SQL + """
SELECT r.name, count(s.students_id)::BIGINT AS student_count
FROM rooms_ok r LEFT JOIN students_ok s ON s.room_id = r.rooms_id
GROUP BY r.name ORDER BY student_count DESC
"""


def _ages(spark, source, as_of) -> DataFrame:
    rooms, students = residents(spark, source)
    ages = students.select(
        F.col("room_id").alias("rooms_id"), whole_years(F.col("birthday"), day(as_of)).alias("age")
    )
    return ages.join(rooms.select("rooms_id", "name"), "rooms_id").select("name", "age")


def rooms_lowest_avg_age(spark: SparkSession, source, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` room names with the lowest mean whole-year age, rounded half away from zero."""
    per_name = _ages(spark, source, as_of).groupBy("name").agg(
        F.round(F.avg("age"), 0).cast("double").alias("avg_age")
    )
    return per_name.orderBy(F.asc_nulls_last("avg_age"), F.asc_nulls_last("name")).limit(k)


ROOMS_LOWEST_AVG_AGE_SQL = _ACCEPT_SQL + """
SELECT r.name, round(avg(date_part('year', age(TIMESTAMP '2025-01-01', s.birthday::TIMESTAMP))))::DOUBLE AS avg_age
FROM students_ok s JOIN rooms_ok r ON r.rooms_id = s.room_id
GROUP BY r.name ORDER BY avg_age ASC NULLS LAST, r.name ASC NULLS LAST LIMIT 5
"""


def rooms_widest_age_range(spark: SparkSession, source, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` room names with the widest whole-year age range; a null range sorts first."""
    per_name = _ages(spark, source, as_of).groupBy("name").agg(
        (F.max("age") - F.min("age")).cast("int").alias("age_range")
    )
    return per_name.orderBy(F.desc_nulls_first("age_range"), F.asc_nulls_last("name")).limit(k)


ROOMS_WIDEST_AGE_RANGE_SQL = _ACCEPT_SQL + """
SELECT r.name, (max(date_part('year', age(TIMESTAMP '2025-01-01', s.birthday::TIMESTAMP)))
                - min(date_part('year', age(TIMESTAMP '2025-01-01', s.birthday::TIMESTAMP))))::INTEGER AS age_range
FROM students_ok s JOIN rooms_ok r ON r.rooms_id = s.room_id
GROUP BY r.name ORDER BY age_range DESC NULLS FIRST, r.name ASC NULLS LAST LIMIT 5
"""


def rooms_mixed_sex(spark: SparkSession, source) -> DataFrame:
    """Rooms (by id) whose students carry more than one distinct non-null sex."""
    rooms, students = residents(spark, source)
    mixed = (
        students.filter(F.col("sex").isNotNull())
        .select(F.col("room_id").alias("rooms_id"), "sex")
        .distinct()
        .groupBy("rooms_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    return rooms.join(mixed, "rooms_id", "left_semi").select("rooms_id", "name")


ROOMS_MIXED_SEX_SQL = _ACCEPT_SQL + """
SELECT r.rooms_id, r.name FROM rooms_ok r
WHERE (SELECT count(DISTINCT sex) FROM students_ok s WHERE s.room_id = r.rooms_id) > 1
"""


REPORT_FORMATS = ("json", "xml")


def dormitory_report_export(
    spark: SparkSession, source, target: str | None = None, formats=REPORT_FORMATS
) -> DataFrame:
    """Load the delivery, count students per room name and export the report in ``formats``.

    Writes ``<target>/report.json`` and ``<target>/report.xml`` folders; an unknown format raises
    ``ValueError`` before anything is written.  Returns the report as read back from the JSON.
    """
    for fmt in formats:
        if fmt not in REPORT_FORMATS:
            raise ValueError(f"unknown report format {fmt!r}; use one of {REPORT_FORMATS}")
    target = target or fresh_dir(spark, "dormitory-report")
    paths = load_dormitory(spark, source, os.path.join(target, "tables"))
    rooms = spark.read.schema(ROOMS_SCHEMA).parquet(paths["rooms"])
    students = spark.read.schema(STUDENTS_SCHEMA).parquet(paths["students"])
    report = occupancy(rooms, students)
    with kept(report):
        written = {fmt: export_report(report, os.path.join(target, f"report.{fmt}"), fmt) for fmt in formats}
    schema = "name string, student_count bigint"
    first = formats[0]
    reader = spark.read.schema(schema)
    if first == "xml":
        back = reader.format("xml").option("rowTag", "Row").option("nullValue", "None").load(written[first])
    else:
        back = reader.json(written[first])
    return back.orderBy(F.desc("student_count"), F.asc_nulls_last("name"))


def delete_rooms(
    spark: SparkSession, rooms: DataFrame, students: DataFrame, deleted: DataFrame, target: str
) -> DataFrame:
    """Delete the ``deleted`` rooms (column rooms_id), clear their students' room, write both
    tables under ``target`` and return the updated students table."""
    with kept(rooms), kept(deleted):
        left, cleared = delete_set_null(rooms, students, deleted, "rooms_id", "room_id")
        left.write.mode("errorifexists").parquet(os.path.join(target, "rooms"))
        cleared.write.mode("errorifexists").parquet(os.path.join(target, "students"))
    return spark.read.schema(STUDENTS_SCHEMA).parquet(os.path.join(target, "students"))


def room_surrogate_keys(spark: SparkSession, source) -> DataFrame:
    """New consecutive ids for raw room records whose id is not all digits.

    Records lacking an id, in record_no order, get m + 1, m + 2, ... where m is the largest
    numeric id of the other records (0 if none).
    """
    raw = read_declared(spark, source, "rooms", ROOMS_RAW).withColumn("_n", numeric_id("id"))
    top = F.broadcast(raw.agg(F.coalesce(F.max("_n"), F.lit(0).cast("bigint")).alias("_m")))
    lacking = raw.filter(~F.coalesce(F.trim("id").rlike(DIGITS), F.lit(False))).select("record_no", "name").crossJoin(top)
    keyed = assign_surrogate_keys(lacking, "rooms_id", "record_no", F.col("_m"))
    return keyed.select("record_no", "rooms_id", "name")


def create_dormitory_tables(spark: SparkSession, target: str) -> dict[str, str]:
    """Create the empty typed rooms, students and quarantine tables under ``target`` if absent."""
    paths = {}
    for name, schema in (("rooms", ROOMS_SCHEMA), ("students", STUDENTS_SCHEMA), ("quarantine", QUARANTINE_SCHEMA)):
        paths[name] = os.path.join(target, name)
        create_table_if_absent(spark, paths[name], schema)
    return paths


ROOM_SURROGATE_KEYS_SQL = """
WITH rr AS (
  SELECT CASE WHEN regexp_matches(trim(id), '^[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS n,
         coalesce(regexp_matches(trim(id), '^[0-9]+$'), false) AS has_id, name, record_no FROM rooms)
SELECT record_no, (SELECT coalesce(max(n), 0) FROM rr) + row_number() OVER (ORDER BY record_no) AS rooms_id,
  name
FROM rr WHERE NOT has_id
"""


STAYS_SCHEMA = "students_id bigint, room_id bigint, from_record bigint"


def add_to_room_history(spark: SparkSession, source, target: str) -> None:
    """Append to the table at ``target`` the stays that the student records of ``source`` begin.

    Only the beginning of a stay is stored; it ends where the student's next one begins, so nothing stored is ever
    changed.  Records up to the beginning of a student's current stay are known already, and later ones with
    the same room begin nothing, so a delivery that comes again adds nothing.  Deliveries must come in order of record_no.
    A student has few records, so each one's are ordered in one task.
    """
    rooms, _ = accept_rooms(read_declared(spark, source, "rooms", ROOMS_RAW))
    records = read_declared(spark, source, "students", STUDENTS_RAW).select(
        numeric_id("id").alias("students_id"), numeric_id("room").alias("room_id"), "record_no"
    )
    records = records.filter("students_id IS NOT NULL").join(rooms.select(F.col("rooms_id").alias("room_id")), "room_id", "left_semi").distinct()
    stored = read_if_exists(spark, target, STAYS_SCHEMA)
    current = stored.groupBy("students_id").agg(F.max(F.struct("from_record", "room_id")).alias("current"))
    news = records.join(current, "students_id", "left").filter("current IS NULL OR record_no > current.from_record")
    before = F.lag("room_id").over(Window.partitionBy("students_id").orderBy("record_no"))
    begins = news.withColumn("before", F.coalesce(before, "current.room_id")).filter("before IS NULL OR before != room_id")
    begins.select("students_id", "room_id", F.col("record_no").alias("from_record")).write.mode("append").parquet(target)


def read_room_history(spark: SparkSession, target: str) -> DataFrame:
    """Every stay of the table at ``target``; to_record is null for the current one."""
    following = F.lead("from_record").over(Window.partitionBy("students_id").orderBy("from_record"))
    return spark.read.schema(STAYS_SCHEMA).parquet(target).withColumn("to_record", following)


def student_room_history(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """The rooms each student has lived in, from all their records: students_id, room_id, from_record, to_record."""
    target = target or fresh_dir(spark, "room-history")
    add_to_room_history(spark, source, target)
    return read_room_history(spark, target)


STUDENT_ROOM_HISTORY_SQL = _ACCEPT_SQL + """,
counting AS (SELECT DISTINCT students_id, room_id, record_no FROM ss
             WHERE students_id IS NOT NULL AND room_id IN (SELECT rooms_id FROM rooms_ok)),
marked AS (SELECT *, lag(room_id) OVER (PARTITION BY students_id ORDER BY record_no) AS before FROM counting)
SELECT students_id, room_id, record_no AS from_record,
  lead(record_no) OVER (PARTITION BY students_id ORDER BY record_no) AS to_record
FROM marked WHERE before IS NULL OR before <> room_id
"""
