"""Near-duplicate documents by b-bit MinHash.

Documents with equal sets of word shingles are one class from the start.  Each class has
a few hundred minima: bands of whole minima propose candidates, and the low two bits of
every minimum, packed into 64-bit words, estimate the similarity of a proposed pair by bit counts,
corrected for minima that agree by chance.  Pairs that may reach the threshold are confirmed on
the full sets.

A band's bucket can hold a large part of all documents, so its pairs are never listed.  In a few
rounds every document is held against one leader of each of its buckets and keeps the most
similar; that joins big groups by a number of links in proportion to their size.  Only then are
documents of one bucket that are still apart compared with each other, all of them, and again only
pairs whose estimate is high enough leave the join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, joined_groups
from marquee.llm.frames import lists, sent_if_few, stored, text_slices
from marquee.llm.words import mix, split_words

_PLACES = np.uint64(0x9E3779B97F4A7C15)
QUICK = 512  # minima that are compared first where a signature has more


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles; a text of fewer words
    has one shingle, all its words."""
    words = split_words(texts)
    h, n = words.hashes, max(0, len(words.hashes) - width + 1)
    joined = h[:n].copy()
    for k in range(1, width):
        joined = mix(joined * _PLACES + h[k : k + n])
    for begin, end in zip(words.first.tolist(), words.first[1:].tolist()):
        if end - begin >= width:
            yield np.unique(joined[begin : end - width + 1])
        elif end > begin:
            short = h[begin : begin + 1].copy()
            for k in range(begin + 1, end):
                short = mix(short * _PLACES + h[k : k + 1])
            yield mix(short + np.uint64(end - begin))
        else:
            yield h[:0]


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low = shingles.astype(np.uint32)[:, None]
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    step = max(1, (1 << 16) // len(factors))  # what is worked on at once fits the processor's cache
    held = np.empty((step, len(factors)), np.uint32)
    for k in range(0, len(low), step):
        part = low[k : k + step]
        values = np.multiply(part, factors, out=held[: len(part)])
        np.minimum(out, np.add(values, shifts, out=values).min(axis=0), out=out)
    return out


def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, n, np.uint32)


def pack_low_bits(values: np.ndarray) -> np.ndarray:
    """Two bits of each value, 32 values to a 64-bit word.  The values are mixed first: without it the low
    bits of two minima agree for all hash functions or for none, as these keep the order of low bits."""
    padded = np.zeros(-(-len(values) // 32) * 32, np.uint64)
    padded[: len(values)] = mix(values.astype(np.uint64)) & np.uint64(3)
    return np.bitwise_or.reduce(padded.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def sketches(docs: DataFrame, width: int, bands: int, rows: int, signature: int) -> DataFrame:
    """Per document: n_shingles, a digest of its shingle set, the band keys and the packed low bits."""
    factors, shifts = hash_functions(max(bands * rows, signature))
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            sizes, digests, keys, bits = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), keys.append(None), bits.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                low = minima(shingles, factors, shifts)
                key = salts
                for part in low[: bands * rows].reshape(bands, rows).T:
                    key = mix(key * _PLACES + part)
                keys.append(key.view(np.int64))
                bits.append(pack_low_bits(low[:signature]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "keys", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, keys array<long>, bits array<long>"
    )


def estimate(a: str, b: str, n: int) -> Column:
    """Similarity from the packed low bits of the first ``n`` minima of two signatures.  Two bits of
    different minima agree by chance once in four, which the estimate takes out."""
    odd = F.lit(0x5555555555555555)

    def differing(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1)).bitwiseAND(odd))

    if n <= QUICK:  # word by word, which Spark compiles; longer sums would make too large a method
        differ = reduce(add, [differing(F.col(a)[i], F.col(b)[i]) for i in range(-(-n // 32))])
    else:
        differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), add)
    return 1 - differ / F.lit(n) / F.lit(0.75)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids with 100 * intersection >= percent * union of their shingle sets.  ``pairs`` is read
    several times."""
    size = pairs.count()

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            own = list(shingle_sets(batch.column("text"), width))
            values = np.concatenate([*own, np.zeros(0, np.uint64)]).view(np.int64)
            sets = lists(values, np.cumsum([0, *map(len, own)]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["id", "shingles"])

    def sets(side: str, name: str) -> DataFrame:
        needed = pairs.select(F.col(side).alias("doc_id")).distinct()
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(sent_if_few(needed, size), "doc_id", "left_semi")
        return texts.mapInArrow(run, "id long, shingles array<long>").toDF(side, name)

    def check(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    held = sent_if_few(pairs, size).join(sets("a", "one"), "a").join(sets("b", "other"), "b")
    return held.select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    bands: int = 40,
    rows: int = 6,
    signature: int = 480,
    long_signature: int = 2048,
    rounds: int = 4,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Words are separated by ASCII white space, without regard to the case of A-Z.  Returns per doc_id:
    n_shingles, component_id (the smallest doc_id reachable over links, itself included) and kept
    (whether that is itself).  Texts that are null, empty or without words have no shingles and link
    with nothing.  Of rows that share a doc_id one text stands for all; rows without a doc_id are
    returned with a null component and kept.  At the default 40 bands of 6, a pair right at 80
    percent is missed by the bands with a chance of 5 in a million and by each estimate with one of 3 in
    100,000.
    """
    unique = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stored(sketches(unique, width, bands, rows, signature), "sketches")
    known = sketched.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(
        known.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("bits").alias("bits"),
            F.first("n_shingles").alias("size"),
        ),
        "shingle-classes",
    )
    buckets = classes.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    buckets = buckets.join(shared, "key").join(classes.select("id", "bits", "size"), "id")
    buckets = stored(buckets.select("key", "id", "bits", "size"), "band-buckets")

    agree = 0.25 + 0.75 * percent / 100  # the share of equal low bits right at the threshold

    def near_enough(other_bits: str, n: int) -> Column:  # at most four standard deviations below
        return estimate("bits", other_bits, n) >= percent / 100 - 4 * (agree * (1 - agree) / n) ** 0.5 / 0.75

    def fits(other_size: str) -> Column:
        return F.least("size", other_size) * 100 >= F.greatest("size", other_size) * percent

    groups, merging = None, True
    for turn in range(rounds + 1):
        members = buckets.withColumn("group", F.col("id"))
        if groups is not None:
            mapped = groups.select("id", F.col("component").alias("joined"))
            members = buckets.join(mapped, "id", "left").withColumn("group", F.coalesce("joined", "id")).drop("joined")
            apart = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
            members = members.join(apart.filter("low < high").select("key"), "key")
        if turn < rounds and merging:
            order = F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), "id", "bits", "group", "size")
            leaders = members.groupBy("key").agg(F.min(order).alias("leader"))
            pairs = (
                members.join(leaders, "key").filter(F.col("group") != F.col("leader.group"))
                .filter(fits("leader.size") & near_enough("leader.bits", signature))
                .select(F.col("id").alias("b"), F.col("leader.id").alias("a"), estimate("bits", "leader.bits", signature).alias("like"))
                .groupBy("b").agg(F.max(F.struct("like", "a")).alias("best")).select("best.a", "b")
            )
        else:  # few documents are left, so they can afford signatures that leave fewer pairs in doubt
            left = unique.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
            longer = sketches(left, width, 1, 1, long_signature).groupBy(F.col("doc_id").alias("id")).agg(F.first("bits").alias("bits"))
            longer = stored(longer.join(classes.select("id", "keys"), "id"), "long-signatures")
            members = members.drop("bits").join(longer, "id")
            first_shared = F.array_min(F.array_intersect("keys", "a_keys"))  # a pair leaves the join from one bucket only
            other = members.select(
                "key", F.col("id").alias("a"), F.col("bits").alias("a_bits"), F.col("size").alias("a_size"), F.col("group").alias("a_group"),
                F.col("keys").alias("a_keys"),
            )
            pairs = (
                members.join(other, "key")
                .filter(
                    (F.col("a") < F.col("id")) & (F.col("a_group") != F.col("group")) & fits("a_size")
                    & near_enough("a_bits", min(QUICK, long_signature)) & (first_shared == F.col("key"))
                    & near_enough("a_bits", long_signature)  # last, as it takes longest
                )
                .select("a", F.col("id").alias("b")).distinct()
            )
        pairs = stored(pairs, "candidate-pairs")
        new = stored(confirmed(pairs, unique, width, percent), "confirmed-links")
        found = new.count()
        if found:
            groups = connected_components(new) if groups is None else joined_groups(groups, new)
        if turn == rounds or not merging:
            break
        merging = found > 0

    by_class = classes.select("digest", F.col("id").alias("component"))
    if groups is not None:
        joined = groups.select(F.col("id").alias("component"), F.col("component").alias("joined"))
        by_class = by_class.join(joined, "component", "left").select("digest", F.coalesce("joined", "component").alias("component"))
    return (
        sketched.join(by_class, "digest", "left")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
