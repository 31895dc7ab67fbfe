"""Pack tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

Every task packs the documents of its own input partition, a few hundred sequences at a time, so
nothing is shuffled and a lost task is simply run again with the same result.

Documents are cut into pieces no longer than a sequence.  Differencing starts with one partial
partition per piece and keeps merging the two most uneven ones, largest sum against smallest, until
one partition into near-equal sequences is left.  What a sequence then holds over its capacity is
cut off and fills those that are short.  The number of sequences follows the number of tokens; the
tail that does not fill one goes to sequences with a power of two of tokens, which trainers run
unpadded, so no sequence needs padding.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import text_slices
from marquee.llm.words import WHITE_SPACE, Words, split_words

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
Piece = tuple[int, int, int]  # document, start, length

# Letters whose lower-case form is one Latin-1 character, and ASCII signs other than the apostrophe.
_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
_SIGNS = r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile(f"[{_LETTERS}0-9{_SIGNS}]+")
_RUNS = re.compile(f"[{_LETTERS}]+|[0-9]|[{_SIGNS}]+")


class WordEncoder:
    """Token ids by word, for tokenizers that treat words between white space independently.

    Words of Latin letters, digits and ASCII signs go straight to the tokenizer's merge table, run by
    run, when the tokenizer lower-cases and splits them the same way (probed once); all other
    words, and those that hold a special token, take its full path.  The ids of words seen before are kept.
    """

    PROBES = ("abc", "Été,", "x1.5%", "naïve--Straße!!", "a|b", "(2024)", "$$$öÿ")

    def __init__(self, tokenizer_json: str, end_id: int, remembered: int = 500_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.full = Tokenizer.from_str(tokenizer_json)
        self.model = self.full.model
        special = [re.escape(t.content) for t in self.full.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.as_bytes = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}
        self.runs: dict[str, list[int]] = {}
        self.remembered = remembered
        self.direct = all(self._plain(w.lower()) == self._whole([w])[0] for w in self.PROBES)
        self.end = np.array([end_id], np.uint32)
        self._forget()

    def _forget(self) -> None:
        """``ids`` begins with the closing id; ``hashes`` are in order, with the place and number of each word's ids."""
        self.ids, self.hashes = self.end, np.zeros(0, np.uint64)
        self.at, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.full.encode_batch_fast(words, add_special_tokens=False)]

    def _plain(self, word: str) -> list[int]:
        ids: list[int] = []
        for run in _RUNS.findall(word):
            known = self.runs.get(run)
            if known is None:
                if len(self.runs) >= 100_000:
                    self.runs.clear()
                known = self.runs[run] = [t.id for t in self.model.tokenize(run.translate(self.as_bytes))]
            ids += known
        return ids

    def encode(self, words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        rest = []
        for i, word in enumerate(words):
            low = word.lower()
            if self.direct and _PLAIN.fullmatch(low) and not self.special.search(word):
                out[i] = self._plain(low)
            else:
                rest.append(i)
        for i, ids in zip(rest, self._whole([words[i] for i in rest])):
            out[i] = ids
        return out


    def look_up(self, found: Words, distinct: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each of the ``distinct`` hashes are, and how many.  ``seen`` is a place of each in ``found``."""
        if len(self.hashes) + len(distinct) > self.remembered:
            self._forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            spans = zip(found.starts[seen[new]].tolist(), found.ends[seen[new]].tolist())
            by_word = self.encode([found.data[s:e].decode() for s, e in spans])
            sizes = np.fromiter(map(len, by_word), np.int64, len(by_word))
            at = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(by_word), np.uint32, int(sizes.sum()))])
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes = hashes[order]
            self.at, self.sizes = np.concatenate([self.at, at])[order], np.concatenate([self.sizes, sizes])[order]
            place = np.searchsorted(self.hashes, distinct)
        return self.at[place], self.sizes[place]


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All token ids, each text closed by the closing id, and where each text begins in them."""
    found = split_words(texts, _KEEP_CASE)
    codes, distinct = pd.factorize(found.hashes)
    seen = np.zeros(len(distinct), np.int64)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]
    at, sizes = encoder.look_up(found, distinct, seen)
    at, sizes = np.append(at, 0), np.append(sizes, 1)
    codes = np.insert(codes, found.first[1:], len(distinct))
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    ids = encoder.ids[np.repeat(at[codes] - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]
    last_word = found.first[1:] + np.arange(len(texts))
    return ids, np.concatenate([[0], ends[last_word]]).astype(np.int64)


_KEEP_CASE = bytes(0x20 if WHITE_SPACE[b] == 0x20 else b for b in range(256))


def difference(sizes: list[int], ways: int) -> list[list[int]]:
    """``ways`` groups of indexes into ``sizes`` with near-equal sums."""
    if not sizes:
        return [[] for _ in range(ways)]
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, [i])]))  # only non-empty groups, largest first
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        apart = ways - len(a)
        merged = a + b[:apart]
        for k, (size, members) in enumerate(b[apart:]):  # a's smallest groups get b's smallest last
            total, own = merged[len(a) - 1 - k]
            merged[len(a) - 1 - k] = (total + size, own + members)
        merged.sort(key=lambda g: -g[0])
        if len(merged) == ways and merged[-1][0]:
            least = merged[-1][0]  # only differences matter from here on
            merged = [(size - least, members) for size, members in merged]
        spread = merged[0][0] - (merged[-1][0] if len(merged) == ways else 0)
        heapq.heappush(heap, (-spread, serial, merged))
        serial += 1
    groups = [members for _, members in heap[0][2]]
    return groups + [[] for _ in range(ways - len(groups))]


def fill(pieces: list[Piece], room: list[int]) -> list[list[Piece]]:
    """The pieces in order, cut where one of the ``room`` sizes is full."""
    out, k = [[] for _ in room], 0
    for doc, start, length in pieces:
        while length:
            while not room[k]:
                k += 1
            part = min(length, room[k])
            out[k].append((doc, start, part))
            room[k] -= part
            start, length = start + part, length - part
    return out


def trim(pieces: list[Piece], excess: int) -> list[Piece]:
    """Take the last ``excess`` tokens off ``pieces`` (changed in place) and return them."""
    cut = []
    while excess:
        doc, start, length = pieces.pop()
        part = min(length, excess)
        cut.append((doc, start + length - part, part))
        if length > part:
            pieces.append((doc, start, length - part))
        excess -= part
    return cut


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces (document index, start, length) holding every token of every document."""
    pieces = [
        (doc, start, min(capacity, length - start))
        for doc, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    total = sum(lengths)
    tail = trim(pieces, total % capacity)
    short = [1 << b for b in reversed(range(capacity.bit_length())) if (total % capacity) >> b & 1]
    groups = difference([p[2] for p in pieces], total // capacity) if total >= capacity else []
    sequences = [[pieces[i] for i in members] for members in groups]
    loose, room = [], []
    for sequence in sequences:
        held = sum(p[2] for p in sequence)
        loose += trim(sequence, max(0, held - capacity))
        room.append(max(0, capacity - held))
    for sequence, more in zip(sequences, fill(loose, room)):
        sequence += more
    return sequences + fill(tail, short)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 2,
    sequences_at_once: int = 128,
    with_ids: bool = True,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, where it starts there, its length, the CRC-32 of its
    token ids (as little-endian 32-bit words), the document's tokens with the closing ``end_id``, its
    sequence, the offset there and, unless ``with_ids`` is false, the ids themselves.  A null text counts as empty: one piece with the
    closing id alone.  Rows with equal or null doc_id are packed as separate documents.  No rows give
    no rows; columns other than doc_id and text are ignored.
    """
    at_once = capacity * sequences_at_once
    schema = SCHEMA + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json, end_id)
        sequence_id = TaskContext.get().partitionId() << 40

        def emit(held):
            nonlocal sequence_id
            rows: list[list] = [[] for _ in range(7)]
            parts = []
            for sequence in pack([end - begin for _, _, begin, end in held], capacity):
                offset = 0
                for k, start, length in sequence:
                    doc_id, ids, begin, _ = held[k]
                    start += begin
                    parts.append(ids[start : start + length])
                    crc = zlib.crc32(parts[-1].astype("<u4"))
                    for column, value in zip(rows, (doc_id, start, length, crc, len(ids), sequence_id, offset)):
                        column.append(value)
                    offset += length
                sequence_id += 1
            columns = [pa.array(c, pa.int64()) for c in rows]
            if with_ids:
                ends = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).astype(np.int32))))
            return pa.RecordBatch.from_arrays(columns, names)

        held, tokens = [], 0  # (doc_id, all its ids, from, to)
        for batch in text_slices(batches, 1 << 20):
            ids, first = encode_texts(batch.column("text"), encoder)
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own, begin = ids[first[k] : first[k + 1]], 0
                while begin < len(own):
                    end = min(len(own), begin + at_once - tokens)
                    held.append((doc_id, own, begin, end))
                    tokens += end - begin
                    begin = end
                    if tokens == at_once:
                        yield emit(held)
                        held, tokens = [], 0
        if held:
            yield emit(held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
