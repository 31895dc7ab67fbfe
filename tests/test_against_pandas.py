"""Statistics checked against pandas and NumPy on the same rows, plus property tests."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.plans import census, film_stats, vectors
from tests.frames import T0, frames, rental as r, ts


@pytest.fixture(scope="module")
def census_pdf(data_root):
    return pd.read_parquet(f"{data_root}/sf0.01/census.parquet")


def test_describe_matches_pandas(spark, sf001, census_pdf):
    want = census_pdf.dropna(subset=["race", "sex"]).groupby(["race", "sex"])["age"].describe()
    got = {(x.race, x.sex): x for x in census.census_age_describe(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for key, row in want.iterrows():
        g = got[key]
        assert g["count"] == row["count"]
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"),
                             ("p75", "75%"), ("max", "max")):
            if pd.isna(row[theirs]):
                assert g[ours] is None
            else:
                assert g[ours] == pytest.approx(row[theirs], rel=1e-9), (key, ours)


def test_group_means_and_shares_match_pandas(spark, sf001, census_pdf):
    want = census_pdf.dropna(subset=["salary", "native_country"]).groupby(["salary", "native_country"])[
        "hours_per_week"].mean()
    got = {(x.salary, x.native_country): x.mean_hours for x in
           census.census_hours_by_salary_country(spark, sf001).collect()}
    assert got == pytest.approx(want.to_dict())
    share = 100 * (census_pdf["native_country"] == "United-States").mean()
    assert census.census_country_share(spark, sf001).first().percent == pytest.approx(share)
    men = census_pdf[census_pdf["sex"] == "Male"]
    assert census.census_male_mean_age(spark, sf001).first().avg_age == pytest.approx(men["age"].mean())


def test_film_length_statistics_match_numpy(spark, data_root):
    lengths = pd.read_parquet(f"{data_root}/sf0.01/film.parquet")["length"].dropna().to_numpy(dtype=float)
    src = f"{data_root}/sf0.01"
    pct = {x.p: x.value for x in film_stats.film_length_percentiles(spark, src).collect()}
    assert [pct[p] for p in range(1, 101)] == pytest.approx(list(np.percentile(lengths, range(1, 101))))
    assert film_stats.film_length_median(spark, src).first().median == pytest.approx(np.median(lengths))
    assert film_stats.film_length_population_std(spark, src).first().std == pytest.approx(np.std(lengths))
    assert film_stats.film_length_percent_above(spark, src).first().percent == pytest.approx(
        100 * np.mean(lengths > 60))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stores=st.lists(st.integers(min_value=1, max_value=3), min_size=1, max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_run_length_decodes_to_input(spark, stores, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rentals = [r(i + 1, ts(2024, 1, 1 + i % 28, i // 28), 100 + s, 1) for i, s in enumerate(stores)]
        inventory = [(100 + s, 1, s, T0) for s in set(stores)]
        runs = vectors.renter_store_runs(spark, frames(spark, rental=rentals, inventory=inventory)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    decoded = [x.store_id for x in sorted(runs, key=lambda x: x.run_no) for _ in range(x.run_length)]
    assert decoded == [stores[i] for i in sorted(range(len(stores)), key=lambda i: (1 + i % 28, i // 28, i))]
    assert all(a.store_id != b.store_id for a, b in zip(sorted(runs, key=lambda x: x.run_no),
                                                       sorted(runs, key=lambda x: x.run_no)[1:]))


@pytest.mark.parametrize("parts", [2, 7])
def test_ranked_percentiles_match_numpy(spark, parts):
    from marquee.operators.stats import ranked_percentiles

    rng = np.random.default_rng(5)
    rows = [("hot", float(x)) for x in rng.normal(0, 100, 3000)]  # many distinct values in one group
    rows += [("small", float(x)) for x in rng.integers(0, 5, 11)] + [("one", 7.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    fractions = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {(x.g, x.p): x.value for x in ranked_percentiles(df, ["g"], "x", fractions).collect()}
        overall = {x.p: x.value for x in ranked_percentiles(df, [], "x", fractions).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in ("hot", "small", "one"):
        values = np.array([x for k, x in rows if k == g and x is not None])
        for p in fractions:
            assert got[(g, p)] == pytest.approx(np.percentile(values, 100 * p), rel=1e-12, abs=1e-9), (g, p)
    everything = np.array([x for _, x in rows if x is not None])
    assert [overall[p] for p in fractions] == pytest.approx(list(np.percentile(everything, [100 * p for p in fractions])))
