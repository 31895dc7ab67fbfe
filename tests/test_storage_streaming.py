"""Stored tables, audits, search and streams on hand-made tables (all values made up)."""

import os
import time
from decimal import Decimal
from marquee.plans import audits, search
from marquee.streaming import payments as pay_stream
from marquee.streaming import rentals as rental_stream
from tests.frames import PAYMENT, RENTAL, T0, film, frames, rental as r, renter, ts


def test_constraint_and_orphan_audits(spark):
    src = frames(
        spark,
        film=[film(1, rating="pg"), film(2, rating=None, year=1800), film(3)],
        actor=[(1, "A" * 46, "B", T0)],
        rental=[r(1, T0, 100, 1), r(1, T0, 100, 1), r(2, T0, 100, 1), r(3, T0, 7, 1)],
        film_actor=[(1, 1, T0), (1, 1, T0), (5, 1, T0)],
    )
    got = {tuple(x) for x in audits.rental_constraint_audit(spark, src).collect()}
    assert got == {("film_rating", "1"), ("film_year", "2"), ("actor_name_length", "1"), ("rental_key", "1"),
                   ("film_actor_key", "1,1"), ("rental_natural_key", "1"), ("rental_natural_key", "2")}
    refs = (("rental", "inventory_id", "inventory", "inventory_id"), ("film_actor", "actor_id", "actor", "actor_id"))
    src["inventory"] = spark.createDataFrame([(100, 1, 1, T0)], "inventory_id bigint, film_id bigint, store_id int, last_update timestamp")
    orphans = {tuple(x) for x in audits.rental_orphan_audit(spark, src, refs).collect()}
    assert orphans == {("rental.inventory_id", 7, 1), ("film_actor.actor_id", 5, 1)}


def test_search_terms_rules(spark):
    src = frames(spark, film=[
        film(1, "THE FATES", description="A ferry-pilot's tale"),
        film(2, "Ferry", description="pilots and fate"),
        film(3, "Ünïcode Ферри 42"),
    ])
    terms = {x.film_id: x.terms for x in search.fulltext_terms(spark, src).collect()}
    assert terms[1] == ["fates", "ferry", "pilot", "s", "tale"]
    assert terms[3] == ["42", "ünïcode", "ферри"]
    hits = {x.film_id for x in search.fulltext_search(spark, src, "Ferry PILOT").collect()}
    assert hits == {1}
    assert search.fulltext_search(spark, src, "the and of").count() == 0


def _land(spark, rows, schema, landing, i):
    # One delivery file per call, landed in order.
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_rental_ingest_stream_restart_has_no_duplicates(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    batches = [[r(1, T0, 1, 1), r(2, T0, 1, 1)], [r(2, T0, 1, 1), r(3, T0, 1, 1)], [r(1, T0, 1, 1), r(4, T0, 1, 1)]]
    _land(spark, batches[0], RENTAL, landing, 0)
    rental_stream.start_rental_ingest(spark, landing, sink, ckpt).awaitTermination()
    for i, b in enumerate(batches[1:], 1):
        _land(spark, b, RENTAL, landing, i)
    rental_stream.start_rental_ingest(spark, landing, sink, ckpt).awaitTermination()
    ids = sorted(x.rental_id for x in rental_stream.read_ingested_rentals(spark, sink).collect())
    assert ids == [1, 2, 3, 4]


def test_open_copies_and_daily_revenue_streams(spark, tmp_path):
    landing, log, ckpt = (str(tmp_path / n) for n in ("landing", "log", "ckpt"))
    _land(spark, [r(1, ts(2024, 1, 2), 10, 5), r(2, ts(2024, 1, 1), 11, 6, ts(2024, 1, 3))], RENTAL, landing, 0)
    _land(spark, [r(3, ts(2024, 1, 1), 10, 7), r(4, ts(2024, 1, 2), 10, 8)], RENTAL, landing, 1)
    rental_stream.start_open_copies(spark, landing, log, ckpt).awaitTermination()
    got = {x.inventory_id: x.customer_id for x in rental_stream.read_open_copies(spark, log).collect()}
    assert got == {10: 8}

    pl, plog, pck = (str(tmp_path / n) for n in ("pl", "plog", "pck"))
    staff = spark.createDataFrame([(1, 3)], "staff_id bigint, store_id int")
    _land(spark, [(1, 1, 1, 1, Decimal("2.00"), ts(2024, 1, 2)), (2, 1, 9, 1, Decimal("5.00"), ts(2024, 1, 2))],
          PAYMENT, pl, 0)
    _land(spark, [(3, 1, 1, 1, Decimal("1.50"), ts(2024, 1, 1, 23))], PAYMENT, pl, 1)
    _land(spark, [(4, 1, 1, 1, Decimal("1.00"), ts(2024, 1, 2, 1))], PAYMENT, pl, 2)
    pay_stream.start_daily_store_revenue(spark, pl, staff, plog, pck).awaitTermination()
    rev = {(str(x.day), x.store_id): (x.total, x.payments) for x in
           pay_stream.read_daily_store_revenue(spark, plog).collect()}
    assert rev == {("2024-01-02", 3): (Decimal("3.00"), 2), ("2024-01-01", 3): (Decimal("1.50"), 1)}


def test_stream_state_partitions_are_set_only_for_the_start(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    _land(spark, [r(1, T0, 1, 1), r(1, T0, 1, 1)], RENTAL, landing, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rental_stream.start_rental_ingest(spark, landing, sink, ckpt, partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert os.path.isdir(os.path.join(ckpt, "state", "0", "2")) and not os.path.isdir(os.path.join(ckpt, "state", "0", "3"))
    assert [x.rental_id for x in rental_stream.read_ingested_rentals(spark, sink).collect()] == [1]


def test_stream_state_is_kept_on_disk_without_changing_the_session(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    _land(spark, [r(1, T0, 1, 1)], RENTAL, landing, 0)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    rental_stream.start_rental_ingest(spark, landing, sink, ckpt, partitions=1).awaitTermination()
    assert spark.conf.get(provider, None) == before
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()


def test_stream_state_is_not_looked_up_again_to_count_it(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    _land(spark, [r(1, T0, 1, 1), r(2, T0, 1, 1)], RENTAL, landing, 0)
    query = rental_stream.start_rental_ingest(spark, landing, sink, ckpt, partitions=1)
    query.awaitTermination()
    state = next(p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"])
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (2, 0)


def test_changelog_compaction_keeps_the_current_table(spark, tmp_path):
    from marquee.streaming.changelog import compact_changelog

    landing, log, ckpt = (str(tmp_path / n) for n in ("landing", "log", "ckpt"))
    _land(spark, [r(1, ts(2024, 1, 2), 10, 5), r(2, ts(2024, 1, 1), 11, 6)], RENTAL, landing, 0)
    _land(spark, [r(3, ts(2024, 1, 3), 10, 7)], RENTAL, landing, 1)
    rental_stream.start_open_copies(spark, landing, log, ckpt).awaitTermination()
    schema = rental_stream.OPEN_COPIES_SCHEMA
    before = sorted(map(tuple, rental_stream.read_open_copies(spark, log).collect()))
    assert compact_changelog(spark, log, ["inventory_id"], schema) == 1
    assert sorted(map(tuple, rental_stream.read_open_copies(spark, log).collect())) == before
    _land(spark, [r(4, ts(2024, 1, 4), 11, 8)], RENTAL, landing, 2)
    rental_stream.start_open_copies(spark, landing, log, ckpt).awaitTermination()
    got = {x.inventory_id: x.customer_id for x in rental_stream.read_open_copies(spark, log).collect()}
    assert got == {10: 7, 11: 8}
    assert compact_changelog(spark, log, ["inventory_id"], schema) == 2
    assert {x.inventory_id: x.customer_id for x in rental_stream.read_open_copies(spark, log).collect()} == got


def test_rental_ingest_stopped_mid_stream_resumes_exactly(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    deliveries = [[r(i, T0, 1, 1), r(i + 100, T0, 1, 1), r(1, T0, 1, 1)] for i in range(1, 7)]
    for i, d in enumerate(deliveries):
        _land(spark, d, RENTAL, landing, i)
    query = rental_stream.start_rental_ingest(spark, landing, sink, ckpt, available_now=False)
    deadline = time.monotonic() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    rental_stream.start_rental_ingest(spark, landing, sink, ckpt).awaitTermination()
    ids = sorted(x.rental_id for x in rental_stream.read_ingested_rentals(spark, sink).collect())
    assert ids == sorted({i for d in deliveries for i in (d[0][0], d[1][0], 1)})
