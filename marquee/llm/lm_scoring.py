"""Probability of documents under a subword lattice language model.

A word's probability sums over every way to spell it with the pieces of an existing subword
vocabulary.  The pieces' weights start from the vocabulary's own scores and are fitted to the distinct
training words.  Words seen in training have one more arc in the lattice, the whole word, which
carries its relative frequency less a discount; the discounted mass weights the spellings.  That is
interpolated absolute discounting with the lattice as its base distribution, so the probabilities of
all words and the end of the document sum to at most one.

A document has its own topic and language and repeats its own words.  Its word shares are therefore taken
as drawn around those of the corpus (a Dirichlet distribution) and integrated out: a word that the
document has used before is likelier there.  How close they keep to the corpus is unknown as
well, so the probability is averaged over several concentrations.

Words are counted and scored once per block of documents and once in the corpus, not once per
occurrence: a block holds the word counts of its documents in packed form, and only its distinct words
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import stored, text_slices
from marquee.llm.lattice import PieceLattice, PieceTable
from marquee.llm.words import split_words

WORD_START = "▁"
END_SHARE = 0.01  # of the base distribution: what the end of a document gets there


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for numbers of 1 or more, by Stirling's series from 8 up."""
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2)) - np.log((x + 3) * (x + 4) * (x + 5) * (x + 6))


def document_log_probabilities(
    row: np.ndarray, logs: np.ndarray, times: np.ndarray, rows: int, concentrations: tuple[float, ...]
) -> np.ndarray:
    """The log probability of each of ``rows`` documents.  Entry i says that document ``row[i]`` holds a
    word of corpus probability exp(``logs[i]``) ``times[i]`` times; words of a document are distinct."""
    size = np.bincount(row, times, rows)
    first, again = np.bincount(row, logs, rows), times > 1
    distinct = np.bincount(row, minlength=rows)
    row, logs, times = row[again], logs[again], times[again]
    total = np.full(rows, -np.inf)
    for c in concentrations:
        share = c * np.exp(logs)
        repeats = np.bincount(row, _log_gamma(share + times) - _log_gamma(share + 1), rows)
        drawn = _log_gamma(c + size) - _log_gamma(np.array([c]))
        total = np.logaddexp(total, first + distinct * math.log(c) + repeats - drawn)
    return total - math.log(len(concentrations))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Word counts of ``docs`` (doc_id, text, learn), many documents to a row: ids, learn and the packed
    (document, word, count) triples, with the block's distinct words and their counts where learn."""
    packed = ["rows", "codes", "counts"]

    def run(batches) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 32
        for block in text_slices(batches, block_bytes):
            parts, ids, learn, rows = [], block.column("doc_id"), block.column("learn"), 0
            for part in text_slices([block], 2 << 20):
                found = split_words(part.column("text"))
                codes, distinct = pd.factorize(found.hashes)
                seen = np.zeros(len(distinct), np.int64)
                seen[codes[::-1]] = np.arange(len(codes))[::-1]
                spans = zip(found.starts[seen].tolist(), found.ends[seen].tolist())
                words = np.array([found.data[s:e] for s, e in spans] + [None], object)[:-1]
                row = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                pairs, times = np.unique(row * max(1, len(distinct)) + codes, return_counts=True)
                row, codes = np.divmod(pairs, max(1, len(distinct)))
                parts.append((row + rows, distinct[codes], times, distinct, words))
                rows += part.num_rows
            row, hashes, times, distinct, words = (np.concatenate(x) for x in zip(*parts))
            codes, every = pd.factorize(np.concatenate([distinct, hashes]))
            first = np.unique(codes[: len(distinct)], return_index=True)[1]
            codes = codes[len(distinct) :]
            learned = np.bincount(codes, times * learn.to_numpy(zero_copy_only=False)[row], len(every)).astype(np.int64)
            whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([serial]), whole(ids, pa.int64()), whole(learn, pa.bool_()),
                    *(pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (row, codes, times)),
                    whole([w.decode() for w in words[first]], pa.string()), whole(learned, pa.int64()),
                ],
                ["block", "ids", "learn", *packed, "words", "learned"],
            )
            serial += 1

    return docs.mapInArrow(
        run,
        "block long, ids array<long>, learn array<boolean>, rows binary, codes binary, counts binary, "
        "words array<string>, learned array<long>",
    )


def _train_lattice(words: DataFrame, piece_model: bytes, passes: int) -> PieceLattice:
    """Weights for the vocabulary's pieces by expectation maximisation over the distinct ``words``, from its
    own scores as the start.  What is collected each time is one number per piece."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    usable = [
        i
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
        and WORD_START not in vocabulary.id_to_piece(i)[1:]
    ]
    pieces = [vocabulary.id_to_piece(i).encode() for i in usable]
    scores = np.array([vocabulary.get_score(i) for i in usable])
    if scores.max(initial=0) <= 0 and scores.min(initial=0) < -100:  # ranks of merges: frequency falls as 1 / rank
        scores = -np.log(10 - scores)
    shares = np.exp(scores - scores.max(initial=0))
    lattice = PieceLattice(PieceTable.build(pieces), np.zeros(0), 0.0, max(map(len, pieces), default=1))

    def weigh(counts: np.ndarray) -> None:
        logs = np.log(counts / counts.sum())
        lattice.weights, lattice.byte_weight = np.append(logs[:-1], -np.inf), float(logs[-1] - np.log(256))

    weigh(np.append(shares, 0.01 * shares.sum() + 1e-9))
    for _ in range(passes):

        def run(batches) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(pieces) + 1)
            for batch in batches:
                counts += lattice.expected_counts([(WORD_START + w).encode() for w in batch.column("word").to_pylist()])
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

        used = words.select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(len(pieces) + 1, 1e-3)
        counts[-1] = 0.5
        counts[used["piece"]] += used["n"]
        weigh(counts)
        lattice.longest = max((len(p) for p, n in zip(pieces, counts) if n > 0.01), default=1)  # longer ones weigh nothing
    lattice.longest = max(map(len, pieces), default=1)  # but may spell words not seen in training
    return lattice


def score_documents(
    docs: DataFrame,
    learn: Column,
    piece_model: bytes,
    block_bytes: int = 12 << 20,
    passes: int = 4,
    concentrations: tuple[float, ...] = (30, 100, 300, 1000, 3000, 10_000, 1e5, 1e7),
) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows where ``learn`` is true.

    ``piece_model`` is a SentencePiece model whose pieces span the lattice.  Words are separated by ASCII
    white space, without regard to the case of A-Z; a document is its words and one end.  Returns per
    row: doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under the add-0.1 unigram model of whole tokens) and score (under the lattice model).
    A null text is an empty one, a null ``learn`` is false; repeated rows are scored and counted
    each.  With nothing to learn from, base_score is 0 for want of a model and spellings alone
    make the score.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(_blocks(marked, block_bytes), "word-blocks")
    in_block = blocks.select("block", F.posexplode(F.arrays_zip("words", "learned")).alias("code", "entry"))
    in_block = in_block.select("block", "code", F.col("entry.words").alias("word"), F.col("entry.learned").alias("learned"))
    words = stored(in_block.groupBy("word").agg(F.sum("learned").alias("n")), "word-counts")

    seen = words.filter("n > 0")
    totals = seen.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
    ).first()
    ends = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    distinct, tokens = totals[0] + (ends > 0), totals[1] + ends
    discount = totals[2] / (totals[2] + 2 * totals[3]) if totals[2] and totals[3] else 0.75
    lattice = _train_lattice(seen, piece_model, passes)
    spellings = (discount * distinct + 1) / (tokens + 1)  # the mass that all spellings share

    def log_model(n: float, log_spelling: float) -> float:
        seen_mass = max(n - discount, 0.0) / (tokens + 1)
        log_rest = math.log(spellings) + log_spelling
        if not seen_mass:
            return log_rest
        return math.log(seen_mass) + math.log1p(math.exp(min(log_rest - math.log(seen_mass), 700)))

    def spell(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n").to_pylist()
            spelled = lattice.log_probabilities([(WORD_START + w).encode() for w in batch.column("word").to_pylist()])
            logs = [log_model(n, math.log1p(-END_SHARE) + log) for n, log in zip(counts, spelled.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(counts, pa.int64()), pa.array(logs)], ["word", "n", "log"])

    spelled = words.mapInArrow(spell, "word string, n long, log double")
    looked_up = in_block.select("block", "code", "word").join(spelled, "word").select(F.col("block").alias("of"), "code", "n", "log")
    end_log = log_model(ends, math.log(END_SHARE))
    base = lambda n: np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1))) if tokens else np.zeros_like(n, float)

    def add_up(key, held: pa.Table, entries: pa.Table) -> pa.Table:
        ids = pa.chunked_array([x.values for x in held.column("ids").combine_chunks()] or [pa.array([], pa.int64())])
        row, codes, times = (
            np.frombuffer(held.column(c)[0].as_py(), np.int32) for c in ("rows", "codes", "counts")
        )
        at = entries.column("code").to_numpy()
        n, log = np.zeros(len(at)), np.zeros(len(at))
        n[at], log[at] = entries.column("n").to_numpy(), entries.column("log").to_numpy()
        total = lambda per_word: np.bincount(row, times * per_word[codes], len(ids))
        ones = np.ones(len(at))
        every = np.arange(len(ids))  # each document also has one end
        score = document_log_probabilities(
            np.append(row, every), np.append(log[codes], np.full(len(ids), end_log)), np.append(times, np.ones(len(ids))), len(ids), concentrations
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_tokens": total(ones).astype(np.int64) + 1,
                "n_known": total(1.0 * (n > 0)).astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(ids), tokens),
                "base_score": total(base(n)) + base(np.array([float(ends)]))[0],
                "score": score / math.log(10),
            }
        )

    held = blocks.select("block", "ids", "rows", "codes", "counts")
    return held.groupBy("block").cogroup(looked_up.groupBy("of")).applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
