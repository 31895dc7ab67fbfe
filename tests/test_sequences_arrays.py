"""Sequence and array operators on made-up rows: known answers, laws and independence from partitioning."""

import datetime
import os
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.arrays import exact_product, matches_patterns, negate_between, not_constant, zero_first_max
from marquee.operators import sequence, stats
from marquee.operators.sequence import ordered_scan
from marquee.plans import vectors
from marquee.session import checkpoint_root
from tests.frames import T0, frames, rental as r, ts


def test_array_known_answers(spark):
    df = spark.createDataFrame(
        [(1, [1, 5, 8, 3, 7]), (2, [4, 9, 9, 2]), (3, [2, 2, 3]), (4, [3, 3, 3])], "id int, v array<bigint>"
    )
    got = {
        x.id: (x.n, x.z, x.c)
        for x in df.select(
            "id", negate_between("v", 3, 8).alias("n"), zero_first_max("v").alias("z"), not_constant("v").alias("c")
        ).collect()
    }
    assert got[1] == ([1, -5, 8, 3, -7], [1, 5, 0, 3, 7], True)
    assert got[2] == ([-4, 9, 9, 2], [4, 0, 9, 2], True)
    assert got[3][2] is True and got[4][2] is False


def test_pattern_match_counts_repeats(spark):
    df = spark.createDataFrame([([1, 1, 5],), ([1, 2, 2],)], "v array<bigint>")
    got = [x.m for x in df.select(matches_patterns("v", [[1, 2]]).alias("m")).collect()]
    assert got == [True, False]


def test_diagonal_product_known_answer(spark):
    m = [[1, 0, 1], [2, 0, 2], [3, 0, 3], [4, 4, 4]]
    diag = [row[i] for i, row in enumerate(m) if i < min(len(m), 3)]
    df = spark.createDataFrame([(diag,)], "d array<bigint>")
    got = df.select(exact_product(F.filter("d", lambda x: x != 0)).alias("p")).first().p
    assert got == 3


def _brute(rows):
    """(group, order, id, value) rows → {id: (pos, prev, run)} computed in plain Python."""
    out, groups = {}, {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    for rs in groups.values():
        rs.sort(key=lambda x: (x[1], x[2]))
        run = -1
        for i, x in enumerate(rs):
            prev = rs[i - 1][3] if i else None
            if i == 0 or prev != x[3]:
                run += 1
            out[x[2]] = (i, prev, run)
    return out


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ordered_scan_matches_brute_force_with_hot_group(spark, parts):
    rng = random.Random(7)
    rows, rid = [], 0
    for g in range(10):
        for _ in range(2000 if g == 3 else rng.randint(0, 30)):
            rid += 1
            rows.append((g, rng.randint(0, 50), rid, rng.choice([None, 1, 1, 2])))
    df = spark.createDataFrame(rows, "g long, t long, id long, v long")
    got = {x.id: (x.pos, x.prev, x.run) for x in ordered_scan(df, ["g"], ["t", "id"], "v", parts).collect()}
    assert got == _brute(rows)


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_ordered_scan_weighted_offsets(spark, parts):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9)) for g in range(4) for i in range(300 if g == 1 else 20)]
    df = spark.createDataFrame(rows, "g long, i long, w long")
    got = {(x.g, x.i): x.offset for x in ordered_scan(df, ["g"], ["i"], weight="w", num_partitions=parts).collect()}
    want, acc = {}, {}
    for g, i, w in sorted(rows):
        want[(g, i)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + w
    assert got == want


def test_run_length_known_answer_and_decoding(spark):
    values = [2, 2, 2, 3, 3, 3, 5]
    rentals = [r(i + 1, ts(2024, 1, 1 + i), 100 + v, 1) for i, v in enumerate(values)]
    inventory = [(100 + v, 1, v, T0) for v in set(values)]
    src = frames(spark, rental=rentals, inventory=inventory)
    runs = sorted((x.run_no, x.store_id, x.run_length) for x in vectors.renter_store_runs(spark, src).collect())
    assert runs == [(0, 2, 3), (1, 3, 3), (2, 5, 1)]
    assert [s for _, s, n in runs for _ in range(n)] == values


def test_max_after_zero_known_answer(spark):
    def run(days):
        rentals = []
        for i, d in enumerate(days):
            start = ts(2024, 1, 1, i)
            rentals.append(r(i + 1, start, 100, 1, None if d is None else start + datetime.timedelta(days=d, hours=1)))
        return vectors.copy_max_days_after_zero(spark, frames(spark, rental=rentals)).first().max_after_zero

    assert run([6, 2, 0, 3, 0, 0, 5, 7, 0]) == 5
    assert run([1, 2, 0]) is None
    assert run([0, None, 4]) is None


def test_sorted_positions_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(stats, "POSITIONS_PER_CHUNK", 7)
    values = [5] * 40 + [1] * 3 + [9] * 11 + [None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = sorted((x.pos, x.x) for x in stats.sorted_positions(df, "x").collect())
    assert got == list(enumerate(sorted(v for v in values if v is not None)))


def test_ordered_scan_carries_state_across_arrow_batches(spark):
    rng = random.Random(11)
    rows = [(g, rng.randint(0, 20), i, rng.choice([None, 1, 2, 2])) for i, g in
            enumerate([0] * 200 + [1] * 3 + [2] * 90)]
    df = spark.createDataFrame(rows, "g long, t long, id long, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = ordered_scan(df.withColumn("w", F.lit(2).cast("long")), ["g"], ["t", "id"], "v", 3, weight="w")
        got = {x.id: (x.pos, x.prev, x.run, x.offset) for x in out.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {k: (*v, 2 * v[0]) for k, v in _brute(rows).items()}
    assert got == want


def test_ordered_scan_keeps_large_integers_beside_nulls(spark):
    large = 2**53
    rows = [(1, 0, large), (1, 1, large + 1), (1, 2, None), (None, 3, large + 1), (large, 4, 5), (large + 1, 5, 5)]
    df = spark.createDataFrame(rows, "g long, t long, v long")
    got = {(x.g, x.t, x.v, x.pos, x.prev, x.run) for x in ordered_scan(df, ["g"], ["t"], "v", 2).collect()}
    assert got == {
        (1, 0, large, 0, None, 0), (1, 1, large + 1, 1, large, 1), (1, 2, None, 2, large + 1, 2),
        (None, 3, large + 1, 0, None, 0), (large, 4, 5, 0, None, 0), (large + 1, 5, 5, 0, None, 0),
    }


def test_ordered_scan_keeps_instants_in_a_daylight_saving_fold(spark):
    fold = datetime.datetime(2024, 11, 3, 5, 53, 20, tzinfo=datetime.timezone.utc)  # 01:53 twice in New York
    df = spark.createDataFrame([(1, fold, 1), (1, fold + datetime.timedelta(hours=1), 2)], "g long, t timestamp, id long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = ordered_scan(df, ["g"], ["t", "id"], "t").select(
            "id", F.unix_micros("t").alias("t"), F.unix_micros("prev").alias("prev")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    micros = int(fold.timestamp()) * 1_000_000
    assert sorted(tuple(x) for x in got) == [(1, micros, None), (2, micros + 3_600_000_000, micros)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 2))),
                  min_size=0, max_size=60),
    parts=st.integers(1, 7),
)
def test_ordered_scan_property(spark, rows, parts):
    data = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, t long, id long, v long")
    got = {x.id: (x.pos, x.prev, x.run) for x in ordered_scan(df, ["g"], ["t", "id"], "v", parts).collect()}
    assert got == _brute(data)


def test_ordered_pairs_of_any_number_of_rows(spark):
    from marquee.operators.joins import ordered_pairs

    df = spark.createDataFrame([(1, [1]), (2, [2]), (3, [3])], "k int, v array<int>")
    found = {(x.left_key, x.right_key, x.left_value[0], x.right_value[0]) for x in ordered_pairs(df, "k", "v").collect()}
    assert found == {(a, b, a, b) for a in (1, 2, 3) for b in (1, 2, 3)}


def test_store_pairs_scan_each_table_once(spark, sf001):
    pairs = vectors.store_weekday_distances(spark, sf001)
    pairs.collect()
    ran = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("rental.parquet") == 1


def test_ordered_scan_leaves_no_files_and_splits_a_hot_group(spark):
    before = checkpoint_root(spark)
    held = set(os.listdir(before))
    rows = spark.range(40_000).select(F.when(F.col("id") < 39_000, 1).otherwise(F.col("id")).alias("g"), (-F.col("id")).alias("o"))
    scanned = ordered_scan(rows, ["g"], ["o"], num_partitions=8)
    assert scanned.agg(F.max("pos")).first()[0] == 38_999
    sizes = sorted(x["n"] for x in scanned.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect())
    assert len(sizes) == 8 and sizes[-1] < 3 * 40_000 / 8
    assert set(os.listdir(before)) == held


def test_ordered_scan_cuts_a_larger_frame_into_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 1_000)
    scanned = ordered_scan(spark.range(40_000).select(F.lit(1).alias("g"), "id"), ["g"], ["id"])
    assert scanned.filter("pos <> id").count() == 0
    sizes = [x["n"] for x in scanned.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 2_000


def test_ordered_scan_searches_many_bounds_in_compiled_steps(spark):
    scanned = ordered_scan(spark.range(20_000).select((F.col("id") % 3).alias("g"), "id"), ["g"], ["id"], num_partitions=900)
    plan = scanned.filter("pos > 5")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and plan.count("_pid") < 900


@pytest.mark.parametrize("group, parts", [(["g"], 1), (["g"], 7), (["h", "g"], None), ([], 3)])
def test_ordered_scan_without_runs_gives_the_same_columns(spark, group, parts):
    """Groups of one row, of many ranges and of nulls; weights that are null, values that are null or no number."""
    rows = spark.range(3_000).select(
        F.when(F.col("id") % 5 < 3, 4.5).when(F.col("id") % 5 == 3, F.col("id") % 400 + 0.25).alias("g"),
        F.when(F.col("id") % 2 == 0, "a").alias("h"), F.timestamp_micros((F.col("id") * 7919) % 3_001).alias("t"),
        F.when(F.col("id") % 3 > 0, F.col("id") - 1_500).alias("w"),
        F.when(F.col("id") % 7 == 0, float("nan")).when(F.col("id") % 7 > 1, F.col("id") / 8).alias("v"),
    )
    for value in ("t", "v"):
        with_runs = ordered_scan(rows, group, ["t"], value, parts, "w").drop("run")
        without = ordered_scan(rows, group, ["t"], value, parts, "w", runs=False)
        assert without.columns == with_runs.columns
        assert Counter(map(str, without.collect())) == Counter(map(str, with_runs.collect()))


def test_ordered_scan_takes_keys_of_any_ordered_type(spark):
    rows = [("b", 1.5), (None, 2.0), ("a\"\\é", 7.0), ("a\"\\é", None), ("", -0.5), ("b", float("inf")), ("b", 1.0)]
    scanned = ordered_scan(spark.createDataFrame(rows, "g string, o double"), ["g"], ["o"], num_partitions=3)
    got = {(x.g, str(x.o)): x.pos for x in scanned.collect()}
    assert got == {
        ("b", "1.0"): 0, ("b", "1.5"): 1, ("b", "inf"): 2, (None, "2.0"): 0, ("a\"\\é", "None"): 0, ("a\"\\é", "7.0"): 1, ("", "-0.5"): 0,
    }
    assert ordered_scan(spark.createDataFrame([], "g string, o double"), ["g"], ["o"], num_partitions=3).count() == 0
