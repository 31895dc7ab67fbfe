"""Group spelling variants: words one edit apart, found by products of letter counts.

One inserted, deleted or replaced character changes a word's letter counts by a vector of squared length at
most two.  Words stand in blocks by their length and letters, the letters folded into a few groups: a word is in the block of its own
counts and in those of one letter less, so any two words one edit apart meet in a block, at the same
length or the next.  There one matrix product of the block with itself gives all squared distances, and only
pairs at most two apart have their edits verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import stored, text_slices
from marquee.llm.words import mix, split_words, text_bytes

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
LETTERS = 96  # columns of the letter counts; characters fold into them by their code
TILE = 2048  # words multiplied with each other at once


def latin_letters(texts: pa.Array) -> pa.Array:
    """The texts with a blank for every byte outside ``[A-Za-z\\u00C0-\\u00FF]``, so that words are runs of those."""
    raw, at = text_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    two = data == 0xC3  # opens the two bytes of U+00C0 to U+00FF and of nothing else
    keep = _LETTER[data] | two
    keep[1:] |= two[:-1]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.tobytes()), pa.py_buffer(np.where(keep, data, 0x20).astype(np.uint8)))


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """word and n for the runs of Latin letters in all texts, A-Z lower-cased."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2 << 20):
            found = split_words(latin_letters(batch.column("text")))
            inner = np.cumsum(np.concatenate([[0], np.frombuffer(found.data, np.uint8) >> 6 == 2]))  # bytes within characters
            length = found.ends - found.starts - (inner[found.ends] - inner[found.starts])
            long = np.flatnonzero(length >= min_length)
            codes, distinct = pd.factorize(found.hashes[long])
            seen = np.zeros(len(distinct), np.int64)
            seen[codes[::-1]] = long[::-1]
            words = [found.data[s:e].decode() for s, e in zip(found.starts[seen].tolist(), found.ends[seen].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(codes, minlength=len(words)))], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


class Characters:
    """The character codes of many words, one after the other."""

    def __init__(self, words: list[str]):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    def counts(self, kinds: int) -> np.ndarray:
        """How many characters of each word have each code modulo ``kinds``."""
        row = np.repeat(np.arange(len(self.length)), self.length)
        held = np.bincount(row * kinds + self.codes % kinds, minlength=len(self.length) * kinds)
        return held.reshape(-1, kinds)

    def padded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The codes of some words, with zeros after their ends."""
        place = np.arange(width)
        inside = place < self.length[rows, None]
        return np.where(inside, self.codes[np.where(inside, self.starts[rows, None] + place, 0)], 0)


def blocks(words: DataFrame, groups: int) -> DataFrame:
    """``words`` (word, n) with a row for every block they stand in.  ``removed`` is the letter group that the
    block lacks (-1: none), ``first`` whether it is the word's first group."""
    places = mix(np.arange(1, groups + 1, dtype=np.uint64))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Characters(batch.column("word").to_pylist()).counts(groups)
            key = held.astype(np.uint64) @ places  # adding a letter adds its group's number
            row, group = np.nonzero(held)
            rows = np.concatenate([np.arange(len(held)), row])
            removed = np.concatenate([np.full(len(held), -1), group])
            first = np.concatenate([np.zeros(len(held), bool), np.diff(row, prepend=-1) > 0])
            block = np.concatenate([key, key[row] - places[group]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.view(np.int64)), batch.column("word").take(pa.array(rows)), batch.column("n").take(pa.array(rows)),
                    pa.array(removed.astype(np.int8)), pa.array(first),
                ],
                ["block", "word", "n", "removed", "first"],
            )

    return words.select("word", "n").mapInArrow(run, "block long, word string, n long, removed byte, first boolean")


def close_pairs(counts: np.ndarray, removed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block's words whose letter counts are at most two apart by squared distance.  Words that
    also meet elsewhere are paired in one block only: that without their first group."""
    squares = (counts * counts).sum(axis=1)
    pairs = []
    for i in range(0, len(counts), TILE):
        a = slice(i, i + TILE)
        for j in range(i, len(counts), TILE):
            b = slice(j, j + TILE)
            apart = squares[a, None] + squares[b] - 2 * (counts[a] @ counts[b].T)
            one, other = np.nonzero(apart <= 2)
            one, other = one + i, other + j
            here = (one < other) & ((removed[one] != removed[other]) | first[one])
            pairs.append((one[here], other[here]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def one_edit_apart(a: np.ndarray, b: np.ndarray, a_length: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Row by row, whether one inserted, deleted or replaced character turns ``a`` into ``b`` (padded codes)."""
    swap = (a_length > b_length)[:, None]
    short, long = np.where(swap, b, a), np.where(swap, a, b)
    least = np.minimum(a_length, b_length)
    inside = np.arange(a.shape[1]) < least[:, None]
    differ = (short != long) & inside
    before = np.where(differ.any(axis=1), differ.argmax(axis=1), least)  # equal characters at the start
    shifted = np.zeros_like(long)
    shifted[:, :-1] = long[:, 1:]
    after = ((short != shifted) & inside & (np.arange(a.shape[1]) >= before[:, None])).any(axis=1)
    return np.where(a_length == b_length, differ.sum(axis=1) == 1, (abs(a_length - b_length) == 1) & ~after)


def edits(words: Characters, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the pairs of ``words`` are one edit apart.  Pairs are taken in order of length, as many at once as
    fit some tens of megabytes."""
    out, length = np.zeros(len(one), bool), np.maximum(words.length[one], words.length[other])
    order, k = np.argsort(length, kind="stable"), 0
    while k < len(order):
        width = int(length[order[min(k + (1 << 16), len(order)) - 1]]) + 1
        some = order[k : k + min(1 << 16, max(1, (1 << 21) // width))]
        a, b = one[some], other[some]
        out[some] = one_edit_apart(words.padded(a, width), words.padded(b, width), words.length[a], words.length[b])
        k += len(some)
    return out


def near_words(words: DataFrame, groups: int) -> DataFrame:
    """Both directions of every pair of ``words`` (word, n) one edit apart: word, near, near_n."""

    def search(table: pa.Table) -> pa.RecordBatch:
        block, removed, first = (table.column(c).to_numpy() for c in ("block", "removed", "first"))
        words = table.column("word").combine_chunks()
        held = Characters(words.to_pylist())
        exact = np.float32 if held.length.max() < 4096 else np.float64  # squares must stay whole numbers
        counts = held.counts(LETTERS).astype(exact)
        cuts = np.flatnonzero(np.diff(block)) + 1
        ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
            if end - start > 1:
                one, other = close_pairs(counts[start:end], removed[start:end], first[start:end])
                ones.append(one + start)
                others.append(other + start)
        one, other = np.concatenate(ones), np.concatenate(others)
        near = edits(held, one, other)
        one, other = one[near], other[near]
        left, right = pa.array(np.concatenate([one, other])), pa.array(np.concatenate([other, one]))
        n = table.column("n").combine_chunks()
        return pa.RecordBatch.from_arrays([words.take(left), words.take(right), n.take(right)], ["word", "near", "near_n"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        held, rows, enough = [], 0, 20_000
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < enough:
                continue
            table = pa.Table.from_batches(held)
            block = table.column("block").to_numpy()
            last = int(np.searchsorted(block, block[-1]))  # the last block may go on in the next batch
            if last:
                yield search(table.slice(0, last))
            held, rows = table.slice(last).to_batches(), len(block) - last
            enough = max(20_000, 2 * rows)
        if rows:
            yield search(pa.Table.from_batches(held))

    dealt = blocks(words, groups).repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for ``forms`` (word, form): the end of each chain.  Every pass doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left")
        if further.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = stored(further.select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def group_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, groups: int = 12
) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text).

    Words are runs of ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z lower-cased, of at least ``min_length``
    characters, that occur at least ``min_count`` times in all texts together.  Two are near if one inserted,
    deleted or replaced character turns one into the other.  A word's form is its near word with the most
    occurrences (ties: the first in code-point order), if that has at least ``ratio`` times its own.

    Returns word, form and root (the last form reached from the word, else itself), n, n_near (the number of near words) and
    form_n.  Null and empty texts have no words; repeated rows count again; other columns are ignored; without
    words there are no rows.  ``ratio`` must be above 1, so that forms never lead back.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(count_words(docs, min_length, min_count), "words")
    near = near_words(words, groups).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
