"""Mine hard negatives for contrastive training, with one candidate list for every cluster of anchors.

For the anchors of a cluster all candidates are sorted once, by how large the inner product with any of
them can be: an anchor at most some angle away from the centre cannot be closer to a candidate than the
candidate's own angle to the centre less that.  Every anchor walks the list until the bound falls below what
it still needs, which certifies that nothing better follows.

Candidates lie in shards of bounded size, by cluster, and are shuffled once.  Anchors stream past the shards they cannot
rule out, a few hundred at a time, so that no task holds all of either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import stored

NOTHING = np.iinfo(np.int64).min
LARGEST = 2**24  # length of a weight vector; longer ones would leave the integers that floats hold exactly
_BLOCK = 1024  # candidates scored at once


def matrix(weights: pa.Array, terms: int) -> np.ndarray:
    """The weights as rows of ``terms`` numbers; shorter vectors weigh nothing in the terms they lack."""
    out = np.zeros((len(weights), terms))
    sizes = np.diff(weights.offsets.to_numpy())
    rows = np.repeat(np.arange(len(weights)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = weights.flatten().to_numpy()
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class Shard:
    """Candidates to search, in order of id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = _unit(self.vectors)

    def walk(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
        k: int, same_label: bool,
    ) -> np.ndarray:
        """For every request (``owner``: its anchor, and the scores it admits) its ``k`` best candidates as keys,
        score * size + (size - 1 - place), or NOTHING."""
        size = len(self.ids)
        centre = _unit(vectors.sum(axis=0))
        radius = _angles(_unit(vectors) @ centre).max()
        bound = self.lengths * np.cos(np.maximum(0, _angles(self.units @ centre) - radius))
        order = np.argsort(-bound, kind="stable")
        lengths = np.linalg.norm(vectors, axis=1)
        best = np.full((len(owner), k), NOTHING)
        for start in range(0, size, _BLOCK):
            some = order[start : start + _BLOCK]
            needed = np.maximum(low, best.min(axis=1) // size)
            going = np.flatnonzero(lengths[owner] * bound[some[0]] * (1 + 1e-9) + 1 >= needed)
            if not len(going):
                break
            scores = (vectors @ self.vectors[some].T).astype(np.int64)
            fits = (labels[:, None] == self.labels[some]) == same_label
            fits &= ids[:, None] != self.ids[some]
            scores = np.where(fits, scores, NOTHING)[owner[going]]
            fits = (scores >= needed[going, None]) & (scores <= high[going, None]) & (scores != NOTHING)
            hit = fits.any(axis=1)
            keys = np.where(fits[hit], scores[hit] * size + (size - 1 - some), NOTHING)
            both = np.hstack([best[going[hit]], keys])
            best[going[hit]] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        return best


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """id, label and integer weights floor(scale * x) of the rows that can take part."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    short = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (F.abs(x.cast("double") * scale) + 1) ** 2) < float(LARGEST) ** 2
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & short)
    one = F.min(F.struct(weights.alias("weights"), F.col("label").cast("long").alias("label")))
    return known.groupBy(F.col("id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*")


class CandidateShards:
    """All candidates dealt to shards, with the little that rules out whole clusters of them."""

    def __init__(self, rows: DataFrame, clusters: int, shard_rows: int):
        self.terms = terms = rows.agg(F.coalesce(F.max(F.size("weights")), F.lit(0))).first()[0]
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(clusters).select("weights").toArrow().column(0).combine_chunks()
        self.centres = centres = _unit(matrix(sample, terms))

        def nearest(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch.column("weights"), terms)
                cosines = _unit(vectors) @ centres.T
                cluster = cosines.argmax(axis=1)
                more = [cluster.astype(np.int32), cosines[np.arange(len(cluster)), cluster], np.linalg.norm(vectors, axis=1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, more)], [*batch.schema.names, "cluster", "cosine", "length"])

        schema = "id long, weights array<long>, label long, cluster int, cosine double, length double"
        self.rows = stored(rows.select("id", "weights", "label").mapInArrow(nearest, schema), "clustered-vectors")
        found = self.rows.groupBy("cluster").agg(F.count("*").alias("n"), F.min("cosine"), F.max("length")).collect()
        self.pieces, self.radius, self.longest = np.zeros(len(centres), int), np.zeros(len(centres)), np.zeros(len(centres))
        for cluster, n, cosine, length in found:  # one row per cluster
            self.pieces[cluster], self.radius[cluster], self.longest[cluster] = -(-n // shard_rows), _angles(cosine), length

    def _dealt(self) -> DataFrame:
        pieces = F.element_at(F.array(*map(F.lit, self.pieces.tolist())), F.col("cluster") + 1)
        return self.rows.withColumn("piece", F.pmod(F.xxhash64("id"), pieces).cast("int"))

    def search(self, requests: DataFrame, k: int, same_label: bool, where: str = "all") -> DataFrame:
        """The ``k`` best candidates in every shard for ``requests`` (id, weights, label, cluster, low, high).
        ``low`` and ``high`` are arrays of equal length, with the scores that each request of an anchor admits.
        ``where`` picks the anchor's "own" cluster, the "others" or "all"; clusters out of reach are left out.
        Returns anchor, request (its place in the arrays), id and score."""
        terms, centres, longest, pieces = self.terms, self.centres, self.longest, self.pieces
        radius = self.radius + 1e-7  # angles near 0 lose half their digits
        names = ["cluster", "piece", "anchor", "id", "weights", "label", "near", "low", "high"]
        kinds = "cluster int, piece int, anchor boolean, id long, weights array<long>, label long, near int, low array<long>, high array<long>"

        def route(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch.column("weights"), terms)
                own = batch.column("cluster").to_numpy()
                apart = np.maximum(0, _angles(_unit(vectors) @ centres.T) - radius)
                bound = np.linalg.norm(vectors, axis=1)[:, None] * longest * np.cos(apart)
                bound = np.where(apart > np.pi / 2, 0, bound)  # a short candidate there may come close to 0
                needed = np.array([min(low, default=2**62) for low in batch.column("low").to_pylist()], float)
                reach = (bound * (1 + 1e-9) + 1 >= needed[:, None]) & (pieces > 0)
                if where != "all":
                    reach &= (np.arange(len(pieces)) == own[:, None]) == (where == "own")
                row, cluster = np.nonzero(reach)
                row, cluster = np.repeat(row, pieces[cluster]), np.repeat(cluster, pieces[cluster])
                new = np.diff(row * len(pieces) + cluster, prepend=-1) != 0
                begin = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
                piece = np.arange(len(row)) - begin
                # Tens of thousands of copies are sent on in parts, so that batches stay small.
                for part in range(0, len(row), 10_000):
                    cut = slice(part, part + 10_000)
                    took = batch.take(pa.array(row[cut]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(cluster[cut].astype(np.int32)), pa.array(piece[cut].astype(np.int32)), pa.array(np.ones(len(row[cut]), bool)),
                            *(took.column(c) for c in ("id", "weights", "label", "cluster", "low", "high")),
                        ],
                        names,
                    )

        def answer(shard: Shard, asked: pa.RecordBatch) -> pa.RecordBatch:
            low, high = asked.column("low"), asked.column("high")
            owner = np.repeat(np.arange(len(low)), np.diff(low.offsets.to_numpy()))
            request = np.arange(len(owner)) - (low.offsets.to_numpy()[:-1] - low.offsets.to_numpy()[0])[owner]
            ids = asked.column("id").to_numpy()
            best = shard.walk(
                ids, asked.column("label").to_numpy(), matrix(asked.column("weights"), terms), owner,
                low.flatten().to_numpy(), high.flatten().to_numpy(), k, same_label,
            )
            row, _ = np.nonzero(best != NOTHING)
            score, place = np.divmod(best[best != NOTHING], len(shard.ids))
            columns = [ids[owner[row]], request[row].astype(np.int32), shard.ids[len(shard.ids) - 1 - place], score]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "request", "id", "score"])

        def run(batches) -> Iterator[pa.RecordBatch]:
            at, held, shard = None, [], None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "piece", "anchor", "near")])
                cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
                for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                    if start == end:
                        continue
                    if at != (keys[0, start], keys[1, start]):
                        at, held, shard = (keys[0, start], keys[1, start]), [], None
                    if not keys[2, start]:
                        part = batch.slice(start, end - start)
                        held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("weights"), terms)))
                        continue
                    shard = shard or Shard(*(np.concatenate(c) for c in zip(*held)))
                    for part in range(start, end, 256):
                        yield answer(shard, batch.slice(part, min(256, end - part)))

        none = F.lit(None).cast("array<long>")
        candidates = self._dealt().select(
            "cluster", "piece", F.lit(False).alias("anchor"), "id", "weights", "label", F.lit(0).alias("near"), none.alias("low"), none.alias("high")
        )
        routed = requests.select("id", "weights", "label", "cluster", "low", "high").mapInArrow(route, kinds)
        dealt = candidates.union(routed).repartition("cluster", "piece").sortWithinPartitions("cluster", "piece", "anchor", "near")
        return dealt.mapInArrow(run, "anchor long, request int, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    in_order = Window.partitionBy("anchor", "request").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    clusters: int = 64,
    shard_rows: int = 8192,
) -> DataFrame:
    """Hard negatives among ``vectors`` (id, embedding, label) for the anchors, rows where ``is_anchor`` holds, a condition on id.

    Scores are inner products of the vectors' integer weights, floor(``scale`` * x); higher ones come first, ties
    by smaller id.  An anchor's positives are its first ``positives`` other rows of its label.  For each of
    them, its negatives are the first ``negatives`` rows of other labels that score at least ``low_percent`` and
    at most ``high_percent`` of what the positive does.  Returns anchor_id, positive_id, rank (of the negative,
    from 1), negative_id, positive_score and negative_score; positives without negatives have no rows.

    Rows without id, label or vector, and vectors with a null or non-finite number, take no part; neither do vectors
    longer than 2**24 / ``scale``, whose scores would not be exact.  Of rows that share an id the one with the
    smallest weights counts.  Other columns are ignored, and an empty table gives no rows.
    """
    shards = CandidateShards(stored(usable(vectors, scale), "vector-weights"), clusters, shard_rows)
    anchors = shards.rows.filter(is_anchor)
    least, most = F.array(F.lit(-(2**60))), F.array(F.lit(2**60))
    first = stored(shards.search(anchors.withColumn("low", least).withColumn("high", most), positives, True, "own"), "near-positives")
    reached = _best(first, positives).filter(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("reached"))
    further = anchors.join(reached, "id", "left").withColumn("low", F.array(F.coalesce("reached", F.lit(-(2**60))))).withColumn("high", most)
    found = _best(first.union(shards.search(further, positives, True, "others")), positives)
    found = stored(found.select("anchor", (F.col("rank") - 1).alias("request"), "id", "score"), "positives")

    def share(percent: int, up: bool) -> Column:  # whole scores from, or up to, that share
        rest = f"+ pmod(-score * {percent}, 100)" if up else f"- pmod(score * {percent}, 100)"
        return F.expr(f"(score * {percent} {rest}) div 100")

    admitted = F.struct("request", share(low_percent, True).alias("low"), share(high_percent, False).alias("high"))
    windows = found.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(admitted)).alias("admitted"))
    requests = anchors.join(windows, "id").withColumn("low", F.col("admitted.low")).withColumn("high", F.col("admitted.high"))
    chosen = _best(shards.search(requests, negatives, False), negatives)
    return chosen.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(found, ["anchor", "request"]).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), "rank", "negative_id",
        F.col("score").alias("positive_score"), "negative_score",
    )
