"""Plan shape: filters and column lists reach the Parquet scans, and no Python runs in the
relational queries."""

import pytest

from marquee.plans import census, dormitory, rental, stock, views


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [rental.top_category_hours_by_city, rental.top_actors_by_rentals, views.sales_by_store,
     stock.customer_balance, census.census_age_describe, views.actor_info],
)
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_filters_pushed_into_scan(spark, sf001):
    text = plan_text(rental.late_rentals(spark, sf001))
    scans = [line for line in text.splitlines() if "rental.parquet" in line]
    assert scans and all("IsNull(return_date)" in s and "LessThan(rental_date" in s for s in scans)


def test_only_needed_columns_read(spark, sf001):
    text = plan_text(rental.top_actors_by_rentals(spark, sf001))
    rental_scans = [line for line in text.splitlines() if "rental.parquet" in line]
    assert rental_scans and all("ReadSchema: struct<rental_id:bigint,inventory_id:bigint>" in s for s in rental_scans)


def test_rewards_month_filter_pushed(spark, sf001):
    text = plan_text(stock.rewards_report(spark, sf001))
    assert "GreaterThanOrEqual(payment_date" in text and "LessThan(payment_date" in text


@pytest.mark.parametrize("query", [rental.top_category_hours_by_city, rental.top_title_hours_by_city])
def test_rank_filters_limit_rows_per_task(spark, sf001, query):
    assert "WindowGroupLimit" in plan_text(query(spark, sf001))


def test_diagonal_rows_limited_per_task(spark, sf001):
    from marquee.plans.vectors import category_diagonal_product

    assert "WindowGroupLimit" in plan_text(category_diagonal_product(spark, sf001))


@pytest.mark.parametrize(
    "query", [dormitory.room_occupancy, dormitory.rooms_lowest_avg_age, dormitory.rooms_widest_age_range, dormitory.rooms_mixed_sex]
)
def test_room_reports_read_each_delivery_once(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert text.count("FileScan") == 2 and text.count("/rooms.parquet") == text.count("/students.parquet") == 1
