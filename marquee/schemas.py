"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips footer inference (one footer read per file, which adds up
over thousands of files) and fails fast when a delivery changes type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, STR = T.LongType(), T.IntegerType(), T.ShortType(), T.StringType()
TS, D, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "film": _struct(
        ("film_id", L), ("title", STR), ("description", STR), ("release_year", I), ("language_id", I),
        ("original_language_id", I), ("rental_duration", S), ("rental_rate", T.DecimalType(4, 2)),
        ("length", S), ("replacement_cost", T.DecimalType(5, 2)), ("rating", STR),
        ("special_features", T.ArrayType(STR)), ("last_update", TS),
    ),
    "actor": _struct(("actor_id", L), ("first_name", STR), ("last_name", STR), ("last_update", TS)),
    "film_actor": _struct(("actor_id", L), ("film_id", L), ("last_update", TS)),
    "film_category": _struct(("film_id", L), ("category_id", I), ("category", STR), ("last_update", TS)),
    "inventory": _struct(("inventory_id", L), ("film_id", L), ("store_id", I), ("last_update", TS)),
    "rental": _struct(
        ("rental_id", L), ("rental_date", TS), ("inventory_id", L), ("customer_id", L),
        ("return_date", TS), ("staff_id", L), ("last_update", TS),
    ),
    "rental_return": _struct(("return_id", L), ("rental_id", L), ("return_date", TS), ("staff_id", L), ("last_update", TS)),
    "payment": _struct(
        ("payment_id", L), ("customer_id", L), ("staff_id", L), ("rental_id", L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", TS),
    ),
    "renter": _struct(
        ("customer_id", L), ("store_id", I), ("first_name", STR), ("last_name", STR), ("email", STR),
        ("activebool", B), ("create_date", D), ("active", I), ("address_id", L), ("address", STR),
        ("address2", STR), ("district", STR), ("city_id", L), ("city", STR), ("country", STR),
        ("postal_code", STR), ("phone", STR), ("last_update", TS),
    ),
    "staff": _struct(
        ("staff_id", L), ("first_name", STR), ("last_name", STR), ("email", STR), ("store_id", I),
        ("is_manager", B), ("active", B), ("username", STR), ("password", STR), ("address", STR),
        ("district", STR), ("city_id", L), ("city", STR), ("country", STR), ("postal_code", STR),
        ("phone", STR), ("store_city", STR), ("store_country", STR), ("last_update", TS),
    ),
    "census": _struct(
        ("age", I), ("workclass", STR), ("fnlwgt", L), ("education", STR), ("education_num", I),
        ("marital_status", STR), ("occupation", STR), ("relationship", STR), ("race", STR), ("sex", STR),
        ("capital_gain", L), ("capital_loss", L), ("hours_per_week", I), ("native_country", STR),
        ("salary", STR),
    ),
    "rooms": _struct(("id", STR), ("name", STR), ("record_no", L)),
    "students": _struct(
        ("id", STR), ("name", STR), ("birthday", STR), ("sex", STR), ("room", STR), ("record_no", L)
    ),
}

RENTAL_SCHEMA = SCHEMAS["rental"]
PAYMENT_SCHEMA = SCHEMAS["payment"]
CENSUS_SCHEMA = SCHEMAS["census"]
ROOMS_RAW = SCHEMAS["rooms"]
STUDENTS_RAW = SCHEMAS["students"]
