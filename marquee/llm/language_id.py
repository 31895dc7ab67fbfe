"""Label spans of mixed-language text.

A naive Bayes model over byte trigrams and whole words scores every word in every language.  The
script of its letters narrows the languages first; then the best path through the words, with a
penalty for each switch of language (Viterbi), labels the spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import text_slices
from marquee.llm.words import WHITE_SPACE, Words, split_words

UNDETERMINED = "und"
#: First code point of each script range; ranges in no particular script are "other".
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Japanese"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"),
)
_STARTS = [start for start, _ in SCRIPTS]
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF = [_NAMES.index(name) for _, name in SCRIPTS]
NO_LETTER = len(_NAMES)
SLOTS = 1 << 16


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [2 * SLOTS, languages]: log probabilities of trigram slots, then of word slots
    scripts: np.ndarray  # [scripts + 1, languages]: which languages a script leaves as candidates


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The code of every word, the hash of every code, and its bytes."""
    codes, hashes = pd.factorize(words.hashes)
    seen = np.zeros(len(hashes), np.int64)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]
    spans = zip(words.starts[seen].tolist(), words.ends[seen].tolist())
    return codes, hashes, [words.data[s:e] for s, e in spans]


def _features(hashes: np.ndarray, vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each word's features, all words in a row, and where each word's begin.  A word has
    one slot per byte (the trigram around it, blanks at its ends included) and one of its own."""
    a = np.frombuffer(b" " + b" ".join(vocabulary) + b" ", np.uint8).astype(np.uint32)
    code = a[:-2] << 16 | a[1:-1] << 8 | a[2:]
    middle = np.flatnonzero(a[1:-1] != 0x20)
    trigrams = (code[middle] * np.uint32(0x9E3779B1)) >> np.uint32(16)
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    ends = np.cumsum(sizes)
    slots = np.insert(trigrams.astype(np.int64), ends, SLOTS + (hashes >> np.uint64(48)).astype(np.int64))
    return slots, ends - sizes + np.arange(len(sizes))


def _scripts(vocabulary: list[bytes]) -> np.ndarray:
    """The script of each word's first letter, NO_LETTER without one."""
    out = np.full(len(vocabulary), NO_LETTER, np.int64)
    for i, word in enumerate(vocabulary):
        for char in word.decode():
            if char.isalpha():
                out[i] = _SCRIPT_OF[bisect_right(_STARTS, ord(char)) - 1]
                break
    return out


def train(docs: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Learn from the text and lang of ``docs`` (doc_id, text, lang); rows lacking either teach nothing.
    At most about ``max_documents`` are used, chosen by a hash of their doc_id."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, max_documents / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, 1 << 20):
            words = split_words(batch.column("text"))
            codes, hashes, vocabulary = _distinct(words)
            if not vocabulary:
                continue
            slots, begins = _features(hashes, vocabulary)
            sizes = np.diff([*begins, len(slots)])
            scripts = _scripts(vocabulary)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            langs, names = pd.factorize(np.array(batch.column("lang").to_pylist(), object))
            for k, name in enumerate(names):
                times = np.bincount(codes[langs[rows] == k], minlength=len(vocabulary))
                own = counts.setdefault(name, np.zeros(2 * SLOTS + NO_LETTER + 1))
                own[: 2 * SLOTS] += np.bincount(slots, np.repeat(times, sizes), 2 * SLOTS)
                own[2 * SLOTS :] += np.bincount(scripts, times, NO_LETTER + 1)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(own[used].astype(np.int64))],
                ["lang", "slot", "n"],
            )

    table = (
        sample.select("text", "lang").mapInArrow(run, "lang string, slot int, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(table["lang"].unique())
    counts = np.zeros((2 * SLOTS + NO_LETTER + 1, len(languages)))
    counts[table["slot"], np.searchsorted(languages, table["lang"])] = table["n"]
    parts = [part + 0.1 for part in (counts[:SLOTS], counts[SLOTS : 2 * SLOTS])]
    weights = np.concatenate([np.log(part / part.sum(axis=0)) for part in parts]).astype(np.float32)
    letters = counts[2 * SLOTS : -1]
    scripts = np.ones((NO_LETTER + 1, len(languages)), bool)
    scripts[:-1] = letters >= 0.01 * np.maximum(1, letters.sum(axis=0))
    return LanguageModel(languages, weights, scripts)


def _word_scores(model: LanguageModel, hashes: np.ndarray, vocabulary: list[bytes], scripts: np.ndarray) -> np.ndarray:
    slots, begins = _features(hashes, vocabulary)
    scores = np.stack([np.add.reduceat(column[slots], begins) for column in model.weights.T], axis=1)
    candidates = model.scripts[scripts]
    scores -= np.where(candidates, scores, -np.inf).max(axis=1, initial=-1e9, keepdims=True)
    scores = np.where(candidates, scores, np.minimum(scores.min(axis=1, keepdims=True), -20))
    scores[~candidates.any(axis=1) | (scripts == NO_LETTER)] = 0
    return scores


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the sum of scores less ``penalty`` per switch."""
    own = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [own]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gain[:-1]]), axis=0)
    if (gain - lowest).max() <= penalty / 2:
        return np.full(len(scores), own)  # no stretch in another language is worth its switches
    total = scores[0].astype(float)
    came = np.empty(scores.shape, np.int64)
    stay = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(total.argmax())
        switch = total[top] - penalty > total
        came[t] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + scores[t]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 20.0, result: str = "language") -> DataFrame:
    """``docs`` (text and any other columns) with one more column ``result``: a struct of lang (that of
    most words), score (their share among words with letters) and spans (first word, number of words
    and language of each stretch; words are separated by ASCII white space).

    A text that is null or has no letter gets lang ``und``, score 0 and no spans, as does every text
    when the model has learned no language.  Ties go to the first language in sorted order.
    """
    kind = "struct<lang:string,score:double,spans:array<struct<start:int,words:int,lang:string>>>"
    span = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])

    def of_slice(texts: pa.Array) -> list[dict]:
        words = split_words(texts, WHITE_SPACE)
        codes, hashes, vocabulary = _distinct(words)
        rows = []
        if vocabulary and model.languages:
            scripts = _scripts(vocabulary)
            scores = _word_scores(model, hashes, vocabulary, scripts)
            lettered = scripts != NO_LETTER
        for begin, end in zip(words.first, words.first[1:]):
            own = codes[begin:end]
            if not model.languages or not len(own) or not lettered[own].any():
                rows.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
                continue
            path = best_path(scores[own], penalty)
            counts = np.bincount(path[lettered[own]], minlength=len(model.languages))
            starts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
            spans = [
                {"start": a, "words": b - a, "lang": model.languages[path[a]]}
                for a, b in zip(starts, [*starts[1:], len(path)])
            ]
            top = int(counts.argmax())
            rows.append({"lang": model.languages[top], "score": float(counts[top] / counts.sum()), "spans": spans})
        return rows

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            rows = [row for part in text_slices([batch], 1 << 20) for row in of_slice(part.column("text"))]
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return docs.withColumn(result, _arrow_iterator_udf(run, kind)("text"))


def _arrow_iterator_udf(run, kind: str):
    run.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)
