"""Exact duplicates, hard negatives and spelling variants against brute force, on small made-up tables."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, hard_negatives, spelling
from marquee.session import fresh_dir

DOCS = "doc_id long, text string, keep_id string, digest string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], DOCS)


def kept(found):
    return Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect())


def test_exact_duplicates_keep_the_largest_id(spark):
    long = "made-up text " * 50_000
    rows = [
        (1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, " "), (7, long), (8, long), (9, "b"), (9, "b"), (None, "a"), (None, "alone"),
        *((i, "hot") for i in range(100, 200)),
    ]
    found = exact_dedup.find_exact_duplicates(table(spark, rows).repartition(5), exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), 4))
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    assert kept(found) == Counter(want)
    digests = {r.doc_id: bytes(r.digest) for r in found.collect()}
    assert digests[4] == hashlib.sha256(b"").digest() and digests[7] == hashlib.sha256(long.encode()).digest()


def test_digest_index_outlives_its_session_object(spark):
    folder = fresh_dir(spark, "index")
    first = exact_dedup.find_exact_duplicates(table(spark, [(5, "a"), (6, "b")]), exact_dedup.DigestIndex(spark, folder, 3))
    assert all(r.kept for r in first.collect())
    again = exact_dedup.DigestIndex(spark, folder, 7)
    assert again.buckets == 3
    later = [(7, "a"), (8, "c"), (5, "a")]  # row 5 is delivered twice
    assert kept(exact_dedup.find_exact_duplicates(table(spark, later), again)) == Counter([(5, 5, 2, True), (7, 5, 2, False), (8, 8, 1, True)])
    assert again.digests().count() == 3
    assert exact_dedup.find_exact_duplicates(table(spark, []), again).count() == 0


def test_a_batch_meets_the_index_without_shuffling_it(spark):
    index = exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), 8)
    index.add(table(spark, [(1, "a")]).select("doc_id", exact_dedup.text_digest("text").alias("digest")))
    batch = spark.range(5).select(F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("digest"))
    plan = batch.join(index.digests().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def brute_force_negatives(rows, positives, negatives, low, high, every):
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    want = set()
    for a, (weights, label) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(weights, v)), i) for i, (v, _) in rows.items() if i != a)
        for s, p in [(s, i) for s, i in scores if rows[i][1] == label][:positives]:
            fits = [(t, i) for t, i in scores if rows[i][1] != label and -low * s <= -100 * t <= -high * s][:negatives]
            want |= {(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(fits)}
    return want


@pytest.mark.parametrize("sizes", [{}, {"clusters": 4, "shard_rows": 20}, {"low_percent": 10, "high_percent": 100, "negatives": 40}])
def test_hard_negatives_match_all_products(spark, sizes):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 5)) * 3
    rows = [(i, [float(x) for x in (centres[i % 4] + rng.normal(size=5)).round(1)], int(rng.integers(3))) for i in range(200)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(30)]  # ties
    rows += [(400, [0.0] * 5, 1), (410, [], 2), (411, [1.0], 2)]
    odd = [(500, None, 1), (510, [1.0, None], 1), (520, [math.nan], 1), (530, [math.inf], 0), (None, [1.0], 0), (540, [1.0], None), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "id long, embedding array<double>, label int").withColumn("anchor", F.lit("extra"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("id") % 10 == 0, **sizes).collect()
    want = brute_force_negatives(
        rows, 5, sizes.get("negatives", 3), sizes.get("low_percent", 50), sizes.get("high_percent", 95), 10
    )
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0


def test_a_walk_ends_once_nothing_better_can_follow():
    # Made-up vectors: a thousand close to the anchor, then many far from it, which are never scored.
    angle = np.concatenate([np.linspace(0, 0.1, 1024), np.full(100_000, 3.0)])
    vectors = np.round(1000 * np.stack([np.cos(angle), np.sin(angle)], axis=1))
    shard = hard_negatives.Shard(np.arange(len(angle)), np.zeros(len(angle), int), vectors)
    shard.vectors[1024:] = np.nan  # scoring them would be seen
    with np.errstate(invalid="raise"):
        best = shard.walk(np.array([-1]), np.array([0]), vectors[:1], np.array([0]), np.array([-(2**60)]), np.array([2**60]), 2, True)
    assert sorted(best[0] // len(angle)) == [10**6, 10**6]


def edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = ["".join(rng.choice(list("abcdé"), 7)) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "Straßenbahn", "straßenbahnen"]
    words = Counter({w: int(n) for w, n in zip(base, rng.integers(2, 2000, len(base)))})
    for w in base:
        for _ in range(4):
            i, c = int(rng.integers(len(w))), str(rng.choice(list("abcdéÉ")))
            words[[w[:i] + w[i + 1 :], w[:i] + c + w[i:], w[:i] + c + w[i + 1 :]][int(rng.integers(3))]] += int(rng.integers(1, 40))
    words |= {"kettengl": 4, "kettenglied": 50, "kettenglie": 500, "kettengli": 40, "kettenglieds": 3}  # a chain of forms
    long = "long" * 20_000
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "12 ¿? āā Ω", f"{long} {long}x {long}", long + "x", "x7y" * 9]
    docs = table(spark, enumerate(texts)).repartition(6)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edit_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in form if form[w])  # some chain is longer than one step
    found = spelling.group_variants(docs).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert spelling.group_variants(docs.limit(0)).count() == 0
