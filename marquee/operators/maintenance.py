"""Table maintenance without a database: keyed appends, deletes, key changes, new keys, stamps.

Parquet tables have no primary keys, cascades or triggers, so each of those effects is written
as a DataFrame job: anti joins for "insert if absent", left joins for "set null" and key maps,
and a join with a match marker for "stamp every matched row".  Results are written to a new
location rather than over files that are still being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` when none is stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (a unique column).

    Written as an aggregate (``min_by`` over a struct of all columns) rather than a window, so
    partial aggregation runs before the shuffle and a key with many rows is not sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.col(order))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    keys: Sequence[str],
    target: str,
    order: str | None = None,
    unique: bool = False,
) -> None:
    """Append to the table at ``target`` the batch rows whose key is not stored yet.

    Stored rows win over the batch; within the batch the row with the smallest ``order`` wins.
    ``unique=True`` states that the batch already has one row per key (no de-duplication
    shuffle).  Running it again with the same batch appends nothing.
    """
    if order and order not in batch.columns:
        raise ValueError(f"order column {order!r} missing")
    if unique:
        rows = batch
    else:
        rows = first_per_key(batch, keys, order) if order else batch.dropDuplicates(list(keys))
    stored = read_if_exists(spark, target, rows.schema)
    rows.join(stored.select(*keys), list(keys), "left_anti").write.mode("append").parquet(target)


def delete_set_null(
    parent: DataFrame,
    child: DataFrame,
    deleted: DataFrame,
    parent_key: str,
    child_ref: str,
) -> tuple[DataFrame, DataFrame]:
    """Remove ``deleted`` keys from ``parent`` and clear the child references to them.

    Returns (parent without the deleted rows, child with ``child_ref`` null where it named one).
    """
    keys = deleted.select(F.col(parent_key).alias("_k")).distinct()
    kept = parent.join(keys, parent[parent_key] == keys["_k"], "left_anti")
    marked = child.join(keys.withColumn("_gone", F.lit(True)), child[child_ref] == keys["_k"], "left")
    cleared = marked.select(
        *[
            (F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).cast(child.schema[c].dataType).alias(c)
             if c == child_ref else F.col(c))
            for c in child.columns
        ]
    )
    return kept, cleared


def apply_key_map(df: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Replace ``column`` by the map's ``new_key`` where its ``old_key`` matches; others keep theirs.
    Of several new keys for one old key the smallest counts."""
    m = key_map.groupBy(F.col("old_key").alias("_old")).agg(F.min("new_key").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("_new"), F.col(c)).cast(df.schema[c].dataType).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def stamp_updates(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    stamp_column: str,
    now: Column,
) -> DataFrame:
    """Apply ``updates`` (key plus changed columns) and set ``stamp_column`` to ``now`` on every
    matched row, whether or not a value changed; unmatched rows keep all values.  Of several
    updates for one key the one with the greatest values, column by column, counts."""
    changed = [c for c in updates.columns if c != key]
    if changed:
        updates = updates.groupBy(key).agg(F.max(F.struct(*changed)).alias("_u")).select(key, "_u.*")
    else:
        updates = updates.distinct()
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in changed]).withColumn("_hit", F.lit(True))
    joined = table.join(u, key, "left")
    out = []
    for c in table.columns:
        if c == stamp_column:
            out.append(F.when(F.col("_hit"), now).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        elif c in changed:
            out.append(F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def assign_surrogate_keys(df: DataFrame, key: str, order: str, after: Column) -> DataFrame:
    """Give rows consecutive new ``key`` values after ``after`` (a one-row aggregate or literal),
    in ``order`` (a unique column).

    Numbering uses the distributed ordered scan, so rows needing keys are never gathered into
    one task; ``after`` is typically the largest key already in use.
    """
    from marquee.operators.sequence import ordered_scan

    numbered = ordered_scan(df, [], [order])
    return numbered.select(*[c for c in df.columns if c != key], (after + F.col("pos") + 1).alias(key))


def create_table_if_absent(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one is stored there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def conform_with_defaults(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to a table's ``schema`` for insertion: columns are cast to the declared types,
    and columns the rows omit take their default (a value or a Column) or null."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
        else:
            d = defaults.get(field.name)
            c = d if isinstance(d, Column) else F.lit(d)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
