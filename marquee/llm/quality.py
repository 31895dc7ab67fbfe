"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features and those of the lines next to it weigh in on that, and so
does the label of the line before.  Forward-backward gives every line's probability of being good, and
their mean weighted by line length is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import text_slices
from marquee.llm.language_id import _arrow_iterator_udf

#: Kinds of bytes whose share of a line is a feature.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:'\"()-?", "!", "|", "#$%&*")
OWN = len(KINDS) + 5
FEATURES = 3 * OWN + 1
_KIND = np.full(256, len(KINDS), np.int64)
for _k, _chars in enumerate(KINDS):
    _KIND[list(_chars.encode())] = _k


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of every line of ``text`` with those of its neighbours, and the lines' lengths."""
    data = text.encode() + b"\n"
    a = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(a == 10)
    lines = len(ends)
    line = np.repeat(np.arange(lines), np.diff(ends, prepend=-1))
    kinds = np.bincount(line * (len(KINDS) + 1) + _KIND[a], minlength=lines * (len(KINDS) + 1))
    kinds = kinds.reshape(lines, -1)[:, : len(KINDS) + 1].astype(float)
    kinds[:, -1] -= 1  # the newline
    sizes = np.diff(ends, prepend=-1) - 1.0
    own = np.zeros((lines, OWN))
    own[:, : len(KINDS) + 1] = kinds / np.maximum(sizes, 1)[:, None]
    own[:, -4] = np.minimum(np.log1p(sizes) / 8, 1)
    for i, words in enumerate(map(bytes.split, data[:-1].split(b"\n"))):
        if words:
            own[i, -3] = sum(map(bytes.__eq__, words, words[1:])) / len(words)  # the same word again
            own[i, -2] = 1 - len(set(words)) / len(words)
            own[i, -1] = min(1.0, sizes[i] / len(words) / 20)
    around = np.zeros((lines, FEATURES))
    around[:, :OWN] = own
    around[1:, OWN : 2 * OWN] = own[:-1]
    around[:-1, 2 * OWN : 3 * OWN] = own[1:]
    around[:, -1] = 1
    return around, sizes + 1


@dataclass
class LineField:
    """``weights`` [features] favour the label good; ``steps`` [2, 2] weigh each pair of labels in turn.
    ``slope`` and ``shift`` turn a mean of marginals into a probability that a document is good."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected count of each pair of labels."""
        emit = np.exp(np.clip(np.stack([np.zeros(len(features)), features @ self.weights], 1), -30, 30))
        emit /= emit.sum(axis=1, keepdims=True)
        step = np.exp(self.steps)
        (s00, s01), (s10, s11) = step.tolist()
        rows = emit.tolist()
        x, y = rows[0]
        ahead = [(x, y)]
        for e0, e1 in rows[1:]:
            x, y = (x * s00 + y * s10) * e0, (x * s01 + y * s11) * e1
            x, y = x / (x + y), y / (x + y)
            ahead.append((x, y))
        x, y = 1.0, 1.0
        behind = [(x, y)]
        for e0, e1 in reversed(rows[1:]):
            x, y = s00 * e0 * x + s01 * e1 * y, s10 * e0 * x + s11 * e1 * y
            x, y = x / (x + y), y / (x + y)
            behind.append((x, y))
        forward, backward = np.array(ahead), np.array(behind[::-1])
        good = forward * backward
        pairs = forward[:-1, :, None] * step * (emit[1:] * backward[1:])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return good[:, 1] / good.sum(axis=1), pairs.sum(axis=0)

    def mean(self, features: np.ndarray, sizes: np.ndarray) -> float:
        return float(np.average(self.marginals(features)[0], weights=sizes))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.slope * (self.mean(*line_features(text)) - 0.5) + self.shift))))


def train(labelled: DataFrame, max_documents: int = 3000, passes: int = 50) -> LineField:
    """Fit the field to ``labelled`` (doc_id, text, label), whose lines all take their document's label.
    At most about ``max_documents`` are used, chosen by a hash of their doc_id; a null text is an
    empty one, and rows with a null label teach nothing.  Without rows every score is a half."""
    known = labelled.filter(F.col("label").isNotNull())
    share = min(1.0, max_documents / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(text or "") for text in batch.column("text").to_pylist()]
            packed = [[x.astype(np.float32).tobytes() for x in column] for column in zip(*found)] or [[], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *(pa.array(column, pa.binary()) for column in packed)], ["label", "features", "sizes"]
            )

    rows = sample.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, features binary, sizes binary").collect()
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    if not rows:
        return field
    examples = [
        (r.label, np.frombuffer(r.features, np.float32).reshape(-1, FEATURES).astype(float), np.frombuffer(r.sizes, np.float32))
        for r in rows
    ]
    every = np.concatenate([features for _, features, _ in examples])
    middle, width = every.mean(axis=0), every.std(axis=0) + 1e-3
    middle[-1], width[-1] = 0, 1  # the constant
    examples = [(label, (features - middle) / width, sizes) for label, features, sizes in examples]
    speed = [np.zeros(FEATURES), np.zeros((2, 2))]
    for _ in range(passes):
        slopes = [-1e-4 * field.weights, -1e-4 * field.steps]
        for label, features, _ in examples:
            good, pairs = field.marginals(features)
            share = 1 / (len(features) * len(examples))  # each document weighs the same
            slopes[0] = slopes[0] + (label - good) @ features * share
            wanted = np.zeros((2, 2))
            wanted[label, label] = len(features) - 1
            slopes[1] = slopes[1] + (wanted - pairs) * share
        for value, slope, past in zip((field.weights, field.steps), slopes, speed):
            past += slope**2
            value += 0.5 * slope / np.sqrt(past + 1e-12)
    means = np.array([field.mean(f, s) for _, f, s in examples]) - 0.5
    labels = np.array([label for label, _, _ in examples])
    field.slope = 8.0
    for _ in range(2000):  # one more logistic fit makes the mean a probability
        wrong = labels - 1 / (1 + np.exp(-(field.slope * means + field.shift)))
        field.slope += (wrong @ means) / len(means) * 8
        field.shift += wrong.mean() * 2
    field.weights = field.weights / width
    field.weights[-1] -= middle @ field.weights
    return field


def score_quality(docs: DataFrame, field: LineField, result: str = "quality_score") -> DataFrame:
    """``docs`` (text and any other columns) with one more column ``result``: the probability, from 0 to 1,
    that the document is good.  A null text is scored as an empty one."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            scores = [field.score(t or "") for part in text_slices([batch], 2 << 20) for t in part.column("text").to_pylist()]
            yield pa.array(scores, pa.float64())

    return docs.withColumn(result, _arrow_iterator_udf(run, "double")("text"))
