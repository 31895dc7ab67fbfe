"""Small hand-made rental tables for tests; every value here is made up for the tests."""

import datetime as dt
from decimal import Decimal

UTC = dt.timezone.utc

FILM = (
    "film_id bigint, title string, description string, release_year int, language_id int, "
    "original_language_id int, rental_duration smallint, rental_rate decimal(4,2), length smallint, "
    "replacement_cost decimal(5,2), rating string, special_features array<string>, last_update timestamp"
)
RENTAL = (
    "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
    "return_date timestamp, staff_id bigint, last_update timestamp"
)
INVENTORY = "inventory_id bigint, film_id bigint, store_id int, last_update timestamp"
FILM_CATEGORY = "film_id bigint, category_id int, category string, last_update timestamp"
FILM_ACTOR = "actor_id bigint, film_id bigint, last_update timestamp"
ACTOR = "actor_id bigint, first_name string, last_name string, last_update timestamp"
PAYMENT = "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp"
RENTER = (
    "customer_id bigint, store_id int, first_name string, last_name string, email string, "
    "activebool boolean, create_date date, active int, address_id bigint, address string, "
    "address2 string, district string, city_id bigint, city string, country string, "
    "postal_code string, phone string, last_update timestamp"
)


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


T0 = ts(2024, 1, 1)


def film(film_id, title="FILM", duration=3, rate="0.99", length=90, description=None, rating="G", year=2006,
         features=None):
    return (film_id, title, description, year, 1, None, duration, Decimal(rate), length, Decimal("9.99"), rating,
            features, T0)


def renter(customer_id, city="Alpha", active=1, activebool=True, first="ANN", last="LEE", store=1):
    return (customer_id, store, first, last, None, activebool, dt.date(2020, 1, 1), active, customer_id,
            "1 Road", None, "D", 1, city, "Land", None, "555", T0)


def rental(rental_id, start, inventory_id, customer_id, end=None, staff=1):
    return (rental_id, start, inventory_id, customer_id, end, staff, T0)


def frames(spark, **tables):
    schemas = {
        "film": FILM, "rental": RENTAL, "inventory": INVENTORY, "film_category": FILM_CATEGORY,
        "film_actor": FILM_ACTOR, "actor": ACTOR, "payment": PAYMENT, "renter": RENTER,
    }
    return {name: spark.createDataFrame(rows, schemas[name]) for name, rows in tables.items()}
