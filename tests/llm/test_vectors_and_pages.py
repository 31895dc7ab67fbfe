"""Top-k search and web archives, on small made-up tables with odd rows."""

import gzip
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import topk_search, warc
from marquee.session import fresh_dir


@pytest.mark.parametrize("sizes", [{}, {"range_rows": 40, "query_rows": 1, "block": 8}])
def test_top_k_matches_all_products(spark, sizes):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(30)]  # ties
    odd = [(300, None), (310, [1.0, None]), (320, [math.nan]), (330, [math.inf]), (None, [1.0]), (340, []), (5, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "id long, embedding array<double>").withColumn("rank", F.lit("extra"))
    weights = {i: [math.floor(256 * x) for x in v] for i, v in vectors} | {340: []}
    want = set()
    for q in [i for i in weights if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(weights[q], w)), i) for i, w in weights.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    found = topk_search.top_k(table, F.col("id") % 10 == 0, **sizes)
    assert set(map(tuple, found.collect())) == want


def test_few_and_no_vectors(spark):
    pair = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, embedding array<double>")
    assert [tuple(r) for r in topk_search.top_k(pair, F.col("id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert topk_search.top_k(pair.limit(0), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("split", [64, 700, 1 << 20])
def test_pages_survive_the_archive(spark, split):
    big = "<p>made-up page</p>" * 50
    pages = [
        (5, "http://a.example/x y\nz", big), (2, None, big), (9, "http://b.example/", big), (1, "http://c.example/é", "tiny"),
        (3, "http://d.example/", "tiny"), (4, "http://e.example/", None), (6, "", ""), (None, "http://f.example/", big),
        (7, "http://g.example/", "ü\r\n\r\n" * 40_000),
    ]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload_digest string")
    archives = warc.write_archives(table.repartition(2), fresh_dir(spark, "warc-test"), file_bytes=1500)
    found = {r.page_id: r for r in warc.read_archives(archives, split_bytes=split).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        body, row = (html or "").encode(), found[page_id]
        again = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if again else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.payload == (None if again else body)


def test_ranges_are_read_by_many_tasks(spark):
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 9).alias("html"))
    archives = warc.write_archives(pages, fresh_dir(spark, "warc-test"))
    assert archives.agg(F.sum("bytes")).first()[0] > 20 * 10_000
    found = warc.read_archives(archives, split_bytes=10_000).withColumn("task", F.spark_partition_id())
    assert found.count() == 2000 and found.select("task").distinct().count() > 1


def test_no_pages(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(table, fresh_dir(spark, "warc-test"))).count() == 0


def test_bytes_that_look_like_a_header_are_passed_over():
    records = [warc.record(i, "u", b"made up %d" % i, None, "d") for i in range(3)]
    junk = warc.MAGIC + b"junk" + gzip.compress(b"no record")
    data = junk + records[0] + junk + records[1] + records[2] + warc.MAGIC
    found = list(warc.members(io.BytesIO(data), 0, len(data), step=16))
    assert [warc.parse(r)[0]["warc-record-id"] for r in found] == [f"<urn:page:{i}>" for i in range(3)]
    second = len(junk + records[0] + junk)
    assert len(list(warc.members(io.BytesIO(data), second, second + 1))) == 1
    assert not list(warc.members(io.BytesIO(data), second + 1, second + 2))
