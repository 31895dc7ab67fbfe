"""Find benchmark passages in documents by a prefix-filtered set join.

A window is a run of words of a benchmark item.  Since a window must be contained whole, a single
token of it has to be looked up: the one that is rarest in the corpus.  Documents send only their
occurrences of such tokens, each with the words around it, to the join; position and length bounds
say whether the window fits there, and comparing the words settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import stored, text_slices
from marquee.llm.words import ALPHANUMERIC, split_words

SLOT_BITS = 24


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _item_words(items: DataFrame) -> DataFrame:
    """item_id and its words, each with the slot its hash falls into."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            found = split_words(batch.column("text"), ALPHANUMERIC)
            words = [found.word(i).decode() for i in range(len(found.hashes))]
            offsets = pa.array(found.first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.ListArray.from_arrays(offsets, pa.array(words, pa.string())),
                    pa.ListArray.from_arrays(offsets, pa.array(_slots(found.hashes).astype(np.int32))),
                ],
                ["item_id", "words", "slots"],
            )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words array<string>, slots array<int>")


def _marked(slots: DataFrame) -> np.ndarray:
    """A bitmap of the slots in use: of fixed size, whatever the number of items."""
    marked = np.zeros(1 << SLOT_BITS, bool)
    marked[slots.distinct().toPandas().iloc[:, 0].to_numpy(np.int64)] = True
    return np.packbits(marked)


def _corpus_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often words of the wanted slots occur in all documents, by slot."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(wanted).view(bool)
        numbered = np.flatnonzero(keep).astype(np.int32)  # only these are counted, so memory follows the items
        counts = np.zeros(len(numbered), np.int64)
        for batch in text_slices(batches, 1 << 20):
            slots = _slots(split_words(batch.column("text"), ALPHANUMERIC).hashes)
            codes, distinct = pd.factorize(slots[keep[slots]])
            counts[np.searchsorted(numbered, distinct)] += np.bincount(codes, minlength=len(distinct))
        used = counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(numbered[used]), pa.array(counts[used])], ["slot", "n"])

    return docs.select("text").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def _occurrences(docs: DataFrame, tokens: np.ndarray, reach: int) -> DataFrame:
    """Per document its number of words and the places where a looked-up token may stand, with up to
    ``reach`` words on either side."""
    place = pa.struct([("position", pa.int32()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])

    def run(batches) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(tokens).view(bool)
        for batch in text_slices(batches, 1 << 20):
            found = split_words(batch.column("text"), ALPHANUMERIC)
            hits = np.flatnonzero(keep[_slots(found.hashes)])
            rows = np.searchsorted(found.first, hits, side="right") - 1
            places: list[list] = [[] for _ in range(batch.num_rows)]
            for i, row in zip(hits.tolist(), rows.tolist()):
                low, high = max(i - reach, int(found.first[row])), min(i + reach + 1, int(found.first[row + 1]))
                around = [w.decode() for w in found.data[found.starts[low] : found.ends[high - 1]].split()]  # at ASCII blanks only
                places[row].append({"position": i - int(found.first[row]), "before": i - low, "around": around})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first)), pa.array(places, pa.list_(place))],
                ["doc_id", "n_words", "places"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<position:int,before:int,around:array<string>>>"
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) lie inside passages of ``items`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or the whole item if it has fewer.  Words
    are runs of ASCII letters, digits and non-ASCII characters, without regard to the case of A-Z.
    Returns per document: doc_id, n_words, n_hit (words inside an occurrence), item_ids (sorted as
    strings).  Null or empty texts have no words and hit nothing; items without words are ignored and
    repeated items count once; documents that share a doc_id are judged together in one row, with the
    words of the longest; those without doc_id get one row for all, without hits.  Other columns are
    ignored.
    """
    size = F.size("words")
    windows = (
        _item_words(items)
        .filter(size > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))))
        .select(
            F.col("item_id").cast("string").alias("item_id"),
            F.slice("words", F.col("at"), window).alias("window"),
            F.slice("slots", F.col("at"), window).alias("slots"),
        )
        .groupBy("window", "slots")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    windows = stored(windows, "benchmark-windows")
    by_word = windows.select("window", "items", F.posexplode("slots").alias("offset", "slot"))
    counts = _corpus_counts(docs, _marked(by_word.select("slot")))
    rarest = (
        by_word.join(counts, "slot", "left")
        .groupBy("window", "items")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "slot", "offset")).alias("best"))
        .filter("best.n > 0")  # else no document holds all its words
        .select("window", "items", "best.slot", "best.offset", F.element_at("window", F.col("best.offset") + 1).alias("token"))
    )
    rarest = stored(rarest, "benchmark-prefixes")
    found = stored(_occurrences(docs, _marked(rarest.select("slot")), window - 1), "benchmark-occurrences")
    start = F.col("before") - F.col("offset")
    length = F.size("window")
    hits = (
        found.filter(F.size("places") > 0)
        .select("doc_id", F.explode("places").alias("place"))
        .select("doc_id", "place.*", F.element_at("place.around", F.col("place.before") + 1).alias("token"))
        .join(rarest, "token")
        .filter((start >= 0) & (start + length <= F.size("around")))
        .filter(F.slice("around", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
        .select("doc_id", (F.col("position") - F.col("offset")).alias("start"), length.alias("length"), "items")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select(
            "doc_id",
            "item_ids",
            F.aggregate(  # spans are sorted: count what each adds beyond the furthest end so far
                "spans",
                F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
                lambda seen, span: F.struct(
                    F.greatest(seen["end"], span["end"]).alias("end"),
                    (seen["n"] + F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("n"),
                ),
                lambda seen: seen["n"],
            ).alias("n_hit"),
        )
    )
    return (
        found.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
