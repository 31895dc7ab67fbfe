"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors become integer term weights.  They are laid out in ranges by the sampled pivot they are most
like, and each range is cut into blocks that keep the greatest and least weight of every term.  A
query's bound for a block is the sum of what each term can add at most.  The blocks of a range
are scored from the highest bound down, until the bound falls below the query's k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import stored

NOTHING = np.iinfo(np.int64).min


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """id and its integer weights floor(scale * x), for vectors of finite numbers with an id.  Of rows that
    share an id the one with the smallest weights counts."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.groupBy("id").agg(F.min(weights).alias("weights"))


def _matrix(weights: pa.Array, terms: int) -> np.ndarray:
    """The weights as rows of ``terms`` numbers; shorter vectors weigh nothing in the terms they lack."""
    out = np.zeros((len(weights), terms), np.int64)
    sizes = np.diff(weights.offsets.to_numpy())
    rows = np.repeat(np.arange(len(weights)), sizes)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, columns] = weights.flatten().to_numpy()
    return out


def search_range(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its k best vectors other than its own (score NOTHING: none).
    Weights must be small enough for sums of products to stay below 2**53."""
    starts = np.arange(0, len(ids), block)
    high = np.maximum.reduceat(vectors, starts).astype(float)
    low = np.minimum.reduceat(vectors, starts).astype(float)
    wanted, rows = queries.astype(float), vectors.astype(float)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.zeros((len(wanted), k), np.int64)
    best = np.full((len(wanted), k), NOTHING, np.int64)
    active = np.arange(len(wanted))
    for turn in range(len(starts)):
        active = active[bounds[active, order[active, turn]] >= best[active, -1]]
        if not len(active):
            break
        for b in np.unique(order[active, turn]).tolist():
            some = active[order[active, turn] == b]
            own = slice(starts[b], starts[b] + block)
            scores = (wanted[some] @ rows[own].T).astype(np.int64)
            scores[query_ids[some, None] == ids[own]] = NOTHING
            better = (scores >= best[some, -1:]).any(axis=1)
            some, scores = some[better], scores[better]
            scores = np.hstack([best[some], scores])
            names = np.hstack([best_ids[some], np.broadcast_to(ids[own], (len(some), len(ids[own])))])
            top = np.lexsort((names, -np.maximum(scores, NOTHING + 1)), axis=1)[:, :k]
            best[some] = np.take_along_axis(scores, top, 1)
            best_ids[some] = np.take_along_axis(names, top, 1)
    return best_ids, best


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    pivots: int = 64,
    range_rows: int = 16_384,
    query_rows: int = 4096,
    block: int = 128,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query of ``vectors`` (id,
    embedding): query_id, rank (from 1), id, score; ties go to the smaller id.

    ``is_query`` is a condition on id.  A query never finds its own id.  Vectors that are null, hold a
    null or non-finite number or have no id take no part; a query with fewer than ``k`` others gets
    them all, an empty table gives no rows.  The ``pivots`` are the vectors with the smallest
    hashes of their ids; they only decide which vectors lie together.
    """
    weighted = stored(quantize(vectors, scale), "vector-weights")
    rows, terms = weighted.agg(F.count("*"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    sample = weighted.orderBy(F.xxhash64("id"), "id").limit(pivots).select("weights").toArrow().column(0).combine_chunks()
    middle = _matrix(sample, terms).astype(float)
    ranges, packs = -(-rows // range_rows) or 1, -(-rows // (query_rows * 10)) or 1

    def nearest(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = (_matrix(batch.column("weights"), terms) @ middle.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(like.astype(np.int32))], ["id", "weights", "pivot"])

    placed = weighted.mapInArrow(nearest, "id long, weights array<long>, pivot int")
    edges = _range_edges(placed, ranges)
    place = F.struct("pivot", "id")
    of_range = F.size(F.filter(edges, lambda edge: edge < place)) if ranges > 1 else F.lit(0)
    pack = F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))
    shards = placed.select("pivot", "id", "weights", of_range.alias("range")).withColumn("pack", pack)
    queries = weighted.filter(is_query).select(
        F.col("id").alias("query_id"), F.col("weights").alias("wanted"), F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("to_pack"),
        F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("to_range"),
    )

    def search(key, own: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not own.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        own = own.sort_by([("pivot", "ascending"), ("id", "ascending")])
        query_ids, ids = asked.column("query_id").to_numpy(), own.column("id").to_numpy()
        wanted, held = (_matrix(t.column(c).combine_chunks(), terms) for t, c in ((asked, "wanted"), (own, "weights")))
        found, scores = search_range(query_ids, wanted, ids, held, k, block)
        there = scores != NOTHING
        return pa.table([np.repeat(query_ids, there.sum(axis=1)), found[there], scores[there]], names)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        shards.groupBy("range", "pack").cogroup(queries.groupBy("to_range", "to_pack"))
        .applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def _range_edges(placed: DataFrame, ranges: int) -> Column:
    """Upper ends (pivot, id) that cut the vectors into ranges of about equal size: quantiles of id
    within each pivot, as many as its share of the rows asks for."""
    if ranges == 1:
        return F.array()
    sizes = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.percentile_approx("id", [i / ranges for i in range(1, ranges + 1)], 10_000).alias("ids"))
    sizes: pd.DataFrame = sizes.orderBy("pivot").toPandas()
    total, before, edges = sizes["n"].sum(), 0, []
    for pivot, n, ids in sizes.itertuples(index=False):
        for edge in range(1, ranges):
            share = (edge * total / ranges - before) / n
            if 0 < share <= 1:
                edges.append((pivot, int(ids[min(ranges, max(1, round(share * ranges))) - 1])))
        before += n
    return F.array(*[F.struct(F.lit(p).cast("int").alias("pivot"), F.lit(i).cast("long").alias("id")) for p, i in edges])
