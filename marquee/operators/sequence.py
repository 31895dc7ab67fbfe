"""Ordered sequences within groups, computed without sending a whole group to one task.

A window ``partitionBy(group).orderBy(...)`` puts every row of a group in one task; one renter
or one copy may hold a large share of all rentals, so the sequence operators here use a
distributed prefix scan instead:

1. Sample range bounds of (group, order) once, give every row the number of its range and sort
   inside each range.  A hot group is cut across many ranges.  A row's range depends on the row and the
   bounds alone, so a task that runs again, or a second read of the rows, finds the same ranges.
2. One pass per range (``mapInArrow``, vectorised numpy) numbers rows within each group
   segment of the range, finds each row's predecessor and counts value runs.
3. The first and last row of every partition form a summary with one row per partition.  A
   running sum over it gives, for each partition, what precedes its first segment (rows and
   runs of the same group in earlier partitions, and the previous value).  The carry table has
   one row per partition, so broadcasting it is bounded by the partition count, not the data.

Where runs are not asked for, step 3 needs no order: only a group that holds a bound can lie in several ranges, and its
rows are summed up per range straight from the input.  The rows are then dealt out, sorted and scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SAMPLES_PER_RANGE = 20
SAMPLES = 10_000  # at least, where the number of ranges is only known after the sample
ROWS_PER_RANGE = 250_000


def _range_bounds(df: DataFrame, keys: Sequence[str], ranges: int, fixed: bool) -> tuple[Column, int]:
    """The bounds that cut ``df`` into ranges by ``keys``, and how many ranges there are.  The bounds are an array of
    structs (k0, k1, ...) of the highest keys of each range but the last.

    These are ``ranges`` or, unless that is ``fixed``, as many more as keep them near ``ROWS_PER_RANGE`` rows, so that
    a task needs no more memory for a larger table.  Every slot of a hash of the keys gives one row to the sample, so
    one pass with partial aggregation finds a sample of bounded size and counts the rows.
    """
    kind = T.StructType([T.StructField(f"k{i}", df.schema[key].dataType) for i, key in enumerate(keys)])
    if fixed and ranges == 1:
        return F.array().cast(T.ArrayType(kind)), 1
    place = F.xxhash64(*keys)
    slots = ranges * SAMPLES_PER_RANGE if fixed else max(ranges * SAMPLES_PER_RANGE, SAMPLES)
    sample = df.groupBy(F.pmod(place, F.lit(slots)).alias("_slot")).agg(
        F.count("*").alias("n"), *[F.min_by(key, place).alias(f"k{i}") for i, key in enumerate(keys)]
    )
    in_order = sample.agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct(*[f"k{i}" for i in range(len(keys))]))).alias("all")
    )
    wanted = F.lit(ranges) if fixed else F.greatest(F.lit(ranges), F.ceil(F.col("n") / F.lit(ROWS_PER_RANGE)))
    step = F.greatest(F.ceil(F.size("all") / wanted), F.lit(1))
    bounds, ranges = in_order.select(F.to_json(F.filter("all", lambda _, i: (i > 0) & (i % step == 0))), wanted).first()
    return F.from_json(F.lit(bounds), T.ArrayType(kind)), ranges


def _with_range_number(df: DataFrame, keys: Sequence[str], edges: Column, ranges: int) -> DataFrame:
    """``df`` with ``_pid``, the number of the range between ``edges`` that a row lies in by ``keys``, from 0.

    The constant ``edges`` are searched by halving, with a step of the plan for each half: unlike a function over an
    array of halves, these steps are compiled.
    """
    own = F.struct(*[F.col(key).alias(f"k{i}") for i, key in enumerate(keys)])
    df = df.withColumn("_pid", F.lit(0))
    for bit in reversed(range((ranges - 1).bit_length())):
        above = F.col("_pid") + F.lit(1 << bit)
        df = df.withColumn("_pid", F.when(F.get(edges, above - 1) < own, above).otherwise(F.col("_pid")))
    return df


def _sums_before(
    df: DataFrame, edges: Column, ranges: int, group: Sequence[str], order: Sequence[str], value: str | None, weight: str | None
) -> DataFrame:
    """For each range that begins within a group, what the group has in earlier ranges: its rows, their weight and the last value."""
    bounds = df.sparkSession.range(1).select(F.explode(edges).alias("_bound"))
    cut = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_bound.k{i}")) for i, g in enumerate(group)], F.lit(True))
    sums = [F.count("*").alias("_cnt")]
    if weight is not None:
        sums.append(F.coalesce(F.sum(weight), F.lit(0)).alias("_wsum"))
    if value is not None:
        may_be_nan = isinstance(df.schema[value].dataType, (T.FloatType, T.DoubleType))
        last = F.nullif(F.col(value), F.lit(float("nan"))) if may_be_nan else F.col(value)
        sums.append(F.max_by(last, F.struct(*order)).alias("_lv"))
    in_cut_groups = df.join(F.broadcast(bounds), cut, "left_semi")
    parts = _with_range_number(in_cut_groups, [*group, *order], edges, ranges).groupBy("_pid", *group).agg(*sums)
    w = Window.partitionBy(*group).orderBy("_pid")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.lag("_pid").over(w).isNotNull().alias("_cont"), F.sum("_cnt").over(earlier).alias("_pos_off")]
    if weight is not None:
        carry.append(F.sum("_wsum").over(earlier).alias("_w_off"))
    if value is not None:
        carry.append(F.lag("_lv").over(w).alias("_plv"))
    return parts.select("_pid", *carry).filter("_cont")


def _local_scan(group: Sequence[str], value: str | None, weight: str | None, schema):
    """Per partition: local position, predecessor and run number within each group segment.

    ``schema`` is the Arrow schema of what it yields.  Everything the returned function uses is
    defined inside it, so Python workers can run it without importing this package.
    """

    def scan(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        # Integers stay integers beside nulls: as floats they would lose digits beyond 2**53.
        exact = {
            pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype(),
        }

        def _same(a, b) -> bool:
            if pd.isna(a) and pd.isna(b):
                return True
            if pd.isna(a) or pd.isna(b):
                return False
            return bool(a == b)

        def _batch(frame):
            return pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

        state = None
        pending = None
        for batch in batches:
            pdf = batch.to_pandas(types_mapper=exact.get)
            n = len(pdf)
            if n == 0:
                continue
            same = np.ones(n, dtype=bool)
            for g in group:
                a, b = pdf[g], pdf[g].shift(1)
                same &= ((a == b).fillna(False) | (a.isna() & b.isna())).to_numpy(dtype=bool)
            if state is None:
                same[0] = False
            else:
                same[0] = all(_same(pdf[g].iloc[0], k) for g, k in zip(group, state["key"]))
            start = ~same
            idx = np.arange(n)
            start_idx = np.maximum.accumulate(np.where(start, idx, -1))
            carried = start_idx < 0
            base = np.where(carried, 0, start_idx)
            lpos = np.where(carried, idx + (state["lpos"] + 1 if state else 0), idx - base)
            if state is None:
                head = np.cumsum(start) == 1
            else:
                head = np.where(carried, state["head"], False)
            out = {"_lpos": lpos.astype(np.int64), "_head": head}
            if weight is not None:
                w = pdf[weight].fillna(0).to_numpy(dtype=np.int64)
                cw = np.cumsum(w)
                before_start = np.where(base > 0, cw[np.maximum(base - 1, 0)], 0)
                inclusive = np.where(carried, cw + (state["lw"] if state else 0), cw - before_start)
                out["_lw"] = (inclusive - w).astype(np.int64)
            if value is not None:
                v = pdf[value]
                prev = v.shift(1)
                if state is not None:
                    prev.iloc[0] = state["val"]
                eq = ((v == prev).fillna(False) | (v.isna() & prev.isna())).to_numpy(dtype=bool)
                change = start | ~eq
                change[0] = start[0] or not eq[0]
                c = np.cumsum(change)
                lrun = np.where(carried, (state["lrun"] if state else 0) + c, c - c[base])
                out["_lprev"] = prev.where(pd.Series(~start, index=prev.index), None)
                out["_lrun"] = lrun.astype(np.int64)
            frame = pdf.assign(**out, _first=False, _tail=False)
            if state is None:
                frame.iloc[0, frame.columns.get_loc("_first")] = True
            state = {
                "key": [pdf[g].iloc[-1] for g in group],
                "val": pdf[value].iloc[-1] if value is not None else None,
                "lpos": int(lpos[-1]),
                "lrun": int(out["_lrun"][-1]) if value is not None else 0,
                "head": bool(head[-1]),
                "lw": int(out["_lw"][-1] + pdf[weight].fillna(0).iloc[-1]) if weight is not None else 0,
            }
            if pending is not None:
                yield _batch(pending)
            pending = frame
        if pending is not None:
            pending.iloc[-1, pending.columns.get_loc("_tail")] = True
            yield _batch(pending)

    return scan


def _ends_before(local: DataFrame, group: Sequence[str], value: str | None, weight: str | None) -> DataFrame:
    """For each range of the scanned rows ``local``, what precedes its first segment, from the first and last row of every range."""
    first = F.struct(
        F.lit(0).alias("_any"),
        *[F.col(g).alias(f"_fg{i}") for i, g in enumerate(group)],
        *([F.col(value).alias("_fv")] if value is not None else []),
    )
    tail = F.struct(
        *[F.col(g).alias(f"_lg{i}") for i, g in enumerate(group)],
        (F.col("_lpos") + 1).alias("_cnt"),
        F.col("_head").alias("_single"),
        *([F.col(value).alias("_lv"), (F.col("_lrun") + 1).alias("_runs")] if value is not None else []),
        *([(F.col("_lw") + F.coalesce(F.col(weight).cast("long"), F.lit(0))).alias("_wsum")]
          if weight is not None else []),
    )
    w = Window.orderBy("_pid")
    ends = local.filter("_first OR _tail").groupBy("_pid")  # one row of each kind in a range
    s = ends.agg(F.max(F.when(F.col("_first"), first)).alias("_f"), F.max(F.when(F.col("_tail"), tail)).alias("_t"))
    s = s.select("_pid", "_f.*", "_t.*")
    cont = F.lag("_pid").over(w).isNotNull()
    for i in range(len(group)):
        cont = cont & F.lag(f"_lg{i}").over(w).eqNullSafe(F.col(f"_fg{i}"))
    s = s.withColumn("_cont", cont)
    if value is not None:
        s = s.withColumn("_merge", F.col("_cont") & F.lag("_lv").over(w).eqNullSafe(F.col("_fv")))
        s = s.withColumn(
            "_true_runs", F.col("_runs") - F.when(F.col("_single") & F.col("_merge"), 1).otherwise(0)
        )
    s = s.withColumn("_new_chain", (~(F.col("_single") & F.col("_cont"))).cast("int"))
    s = s.withColumn("_chain", F.sum("_new_chain").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wc = Window.partitionBy("_chain").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_cum_cnt", F.sum("_cnt").over(wc))
    carry_cols = [
        "_pid",
        "_cont",
        F.when(F.col("_cont"), F.lag("_cum_cnt").over(w)).otherwise(0).alias("_pos_off"),
    ]
    if weight is not None:
        s = s.withColumn("_cum_w", F.sum("_wsum").over(wc))
        carry_cols.append(F.when(F.col("_cont"), F.lag("_cum_w").over(w)).otherwise(0).alias("_w_off"))
    if value is not None:
        s = s.withColumn("_cum_runs", F.sum("_true_runs").over(wc))
        carry_cols += [
            F.when(F.col("_cont"), F.lag("_cum_runs").over(w) - F.col("_merge").cast("long"))
            .otherwise(0)
            .alias("_run_off"),
            F.when(F.col("_cont"), F.lag("_lv").over(w)).alias("_plv"),
        ]
    return s.select(*carry_cols)


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str | None = None,
    num_partitions: int | None = None,
    weight: str | None = None,
    runs: bool = True,
) -> DataFrame:
    """Adds ``pos`` (0-based position within the group in ``order``) and, with ``value``,
    ``prev`` (the previous row's value within the group, null for the first) and ``run``
    (0-based number of the run of equal consecutive values the row belongs to).  With an
    integer ``weight`` column it adds ``offset``, the sum of the weights of the earlier rows
    of the group (a running total that never passes through one partition).

    ``runs=False`` leaves ``run`` out.  Then the rows are sorted and scanned once instead of twice, for one more plain
    read of ``df``: the better choice where ``df`` is kept.

    ``order`` must give a total order within each group (end it with a unique column).  An
    empty ``group`` numbers the whole frame.  Without ``num_partitions`` their number is that of Spark's shuffles, or
    more for a large frame.  ``df`` is read more than once and must hold the same rows each time.
    Numbers that are NaN come back as null.
    """
    group, order = list(group), list(order)
    # Instants cross into Python as epoch microseconds: no session-time-zone conversion, so a
    # wall-clock time inside a daylight-saving fold cannot shift, and int64 is cheaper to move.
    instants = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    original = df
    df = df.select(*[F.unix_micros(c).alias(c) if c in instants else F.col(c) for c in df.columns])
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    edges, n = _range_bounds(df, keys, n, fixed=num_partitions is not None)
    unnumbered, df = df, _with_range_number(df, keys, edges, n)
    fields = list(df.schema.fields) + [
        T.StructField("_lpos", T.LongType()),
        T.StructField("_head", T.BooleanType()),
    ]
    if value is not None:
        fields += [
            T.StructField("_lprev", df.schema[value].dataType),
            T.StructField("_lrun", T.LongType()),
        ]
    if weight is not None:
        fields += [T.StructField("_lw", T.LongType())]
    fields += [T.StructField("_first", T.BooleanType()), T.StructField("_tail", T.BooleanType())]
    local = (
        df.repartitionById(n, "_pid")
        .sortWithinPartitions(*keys)
        .mapInArrow(_local_scan(group, value, weight, to_arrow_schema(T.StructType(fields))), T.StructType(fields))
    )

    carry = _ends_before(local, group, value, weight) if runs else _sums_before(unnumbered, edges, n, group, order, value, weight)
    joined = local.join(F.broadcast(carry), "_pid", "inner" if runs else "left")
    head_cont = F.col("_head") & (F.col("_cont") if runs else F.col("_cont").isNotNull())

    def restored(c):
        return F.timestamp_micros(F.col(c)).alias(c) if c in instants else F.col(c)

    result = [
        *[restored(c) for c in original.columns],
        (F.col("_lpos") + F.when(head_cont, F.col("_pos_off")).otherwise(0)).alias("pos"),
    ]
    if weight is not None:
        result.append((F.col("_lw") + F.when(head_cont, F.col("_w_off")).otherwise(0)).alias("offset"))
    if value is not None:
        prev = F.when(head_cont & (F.col("_lpos") == 0), F.col("_plv")).otherwise(F.col("_lprev"))
        result.append((F.timestamp_micros(prev) if value in instants else prev).alias("prev"))
        if runs:
            result.append((F.col("_lrun") + F.when(head_cont, F.col("_run_off")).otherwise(0)).alias("run"))
    return joined.select(*result)
