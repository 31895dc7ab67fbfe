"""Distribution and census statistics on hand-made inputs with known answers."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import census, film_stats
from marquee.plans.stock import film_distinct_renters_approx
from tests.frames import film, frames

# Calorie values of 77 cereals as value × count (the distribution the statistics were written for).
CALORIES = {50: 3, 70: 2, 80: 1, 90: 7, 100: 17, 110: 29, 120: 10, 130: 2, 140: 3, 150: 2, 160: 1}


def test_empty_lengths_give_nulls_and_no_percentile_rows(spark):
    f = frames(spark, film=[film(1, length=None)])
    assert film_stats.film_length_median(spark, f).first().median is None
    assert film_stats.film_length_percent_above(spark, f).first().percent is None
    assert film_stats.film_length_percentiles(spark, f).count() == 0
    assert film_stats.film_length_first_percentile_above(spark, f).first().value is None


CENSUS_COLS = census.CENSUS_SCHEMA.simpleString()


# Census rows below are made up for the tests.
def person(age, sex="Male", salary="<=50K", race="White", education="HS-grad", occupation="Sales",
           hours=40, marital="Never-married", country="United-States"):
    return (age, "Private", 1, education, 9, marital, occupation, "Husband", race, sex, 0, 0, hours, country, salary)


def test_census_age_groups_and_edges(spark):
    rows = [person(15), person(16), person(34), person(35), person(69), person(70), person(99), person(100),
            person(None)]
    src = {"census": spark.createDataFrame(rows, CENSUS_COLS)}
    got = {x.age: x.age_group for x in census.census_age_groups(spark, src).collect()}
    assert got == {15: None, 16: "young", 34: "young", 35: "adult", 69: "adult", 70: "retiree", 99: "retiree",
                   100: None, None: None}


def test_census_all_in_set_on_empty_is_true_and_null_education_fails(spark):
    none = {"census": spark.createDataFrame([person(30)], CENSUS_COLS)}
    assert census.census_high_earner_education(spark, none).first().all_higher_education is True
    bad = {"census": spark.createDataFrame([person(30, salary=">50K", education=None)], CENSUS_COLS)}
    assert census.census_high_earner_education(spark, bad).first().all_higher_education is False


def test_census_top_group_tie_goes_to_younger(spark):
    rows = [person(20, salary=">50K"), person(40, salary=">50K"), person(80, salary=">50K")]
    src = {"census": spark.createDataFrame(rows, CENSUS_COLS)}
    assert [x.age_group for x in census.census_top_age_group(spark, src).collect()] == ["young"]


def test_census_deviation_of_one_row_is_null_and_null_keys_dropped(spark):
    rows = [person(30, salary=">50K"), person(40, salary=None), person(50, sex=None)]
    src = {"census": spark.createDataFrame(rows, CENSUS_COLS)}
    by_salary = {x.salary: (x.mean_age, x.std_age) for x in census.census_age_by_salary(spark, src).collect()}
    assert by_salary == {">50K": (30.0, None), "<=50K": (50.0, None)}
    assert Counter(x.sex for x in census.census_sex_counts(spark, src).collect()) == Counter({"Male": 1})


def test_census_married_share_null_status_is_unmarried(spark):
    rows = [person(30, marital="Married-civ-spouse", salary=">50K"), person(30, marital=None),
            person(30, marital="married-lower", salary=">50K"), person(30, sex="Female", marital="Married-x")]
    src = {"census": spark.createDataFrame(rows, CENSUS_COLS)}
    got = {x.married: x.percent for x in census.census_married_high_share(spark, src).collect()}
    assert got == {True: 100.0, False: 50.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_within_rank_tolerance(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    c = spark.read.parquet(f"{path}/census.parquet").filter("race is not null and sex is not null and age is not null")
    ages = {}
    for x in c.select("race", "sex", "age").collect():
        ages.setdefault((x.race, x.sex), []).append(x.age)
    for x in census.census_age_quantiles_approx(spark, path).collect():
        s = sorted(ages[(x.race, x.sex)])
        n = len(s)
        assert x.n == n
        for k, q in ((25, x.q25), (50, x.q50), (75, x.q75)):
            lo = max(1, int((k / 100 - 0.01) * n // 1))
            hi = min(n, -int(-(k / 100 + 0.01) * n // 1))
            assert q in s[lo - 1:hi], (x.race, x.sex, k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_renters_within_tolerance(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rentals = spark.read.parquet(f"{path}/rental.parquet")
    inv = spark.read.parquet(f"{path}/inventory.parquet")
    per_film = rentals.join(inv, "inventory_id").groupBy("film_id").agg(F.countDistinct("customer_id").alias("e"))
    exact = {x.film_id: x.e for x in per_film.collect()}
    got = {x.film_id: x.renters for x in film_distinct_renters_approx(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - e) <= 0.15 * e + 1 for f, e in exact.items())
    close = sum(abs(got[f] - e) <= 0.05 * e + 1 for f, e in exact.items())
    assert close >= 0.99 * len(exact)
