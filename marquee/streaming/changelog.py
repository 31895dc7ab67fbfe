"""Exactly-once result tables for streaming aggregations, kept as a change log.

An aggregation in update mode emits, per micro-batch, the new value of every key it touched.
Each batch is written to its own ``batch_id=<n>`` folder with overwrite, so a batch replayed
after a failure replaces itself instead of adding rows.  The current table is the latest
version of each key, read with one aggregate (``max_by`` over batch_id), never by rewriting
the whole table per batch; ``compact_changelog`` snapshots it so later reads skip old batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves its changes, not the whole state
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",  # for all parts on an executor together
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # costs a second lookup for each row written; progress then reports no total
}


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch as its own idempotent version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def _snapshots_dir(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _versioned(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """All stored versions (rows with ``batch_id``): the newest snapshot, if any, plus the
    change-log batches after it (older batches are pruned by their ``batch_id`` folder)."""
    versioned = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    empty = spark.createDataFrame([], versioned)
    try:
        snaps = spark.read.schema(
            T.StructType(versioned.fields + [T.StructField("upto", T.LongType())])
        ).parquet(_snapshots_dir(path))
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException:
        snaps, upto = None, None
    try:
        log = spark.read.schema(versioned).parquet(path)
    except AnalysisException:
        log = empty
    if upto is None:
        return log
    snapshot = snaps.filter(F.col("upto") == upto).drop("upto")
    return snapshot.unionByName(log.filter(F.col("batch_id") > upto))


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """Current table of a change log: for every key, the row from its latest batch."""
    versions = _versioned(spark, path, keys, schema)
    others = [c for c in schema.names if c not in keys]
    return (
        versions.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
        .select(*schema.names)
    )


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema) -> int | None:
    """Write the current table as a snapshot covering every batch logged so far.

    Later reads start from the newest snapshot and only scan batches after it.  Nothing is
    deleted; removing old batch folders is left to the table's retention policy.  Returns the
    last batch id covered, or None when nothing was logged yet.
    """
    versions = _versioned(spark, path, keys, schema)
    upto = versions.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    others = [c for c in schema.names if c not in keys]
    current = (
        versions.groupBy(*keys)
        .agg(F.max_by(F.struct(*others, "batch_id"), F.col("batch_id")).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*others, "batch_id"]])
    )
    target = os.path.join(_snapshots_dir(path), f"upto={upto}")
    try:
        current.write.mode("errorifexists").parquet(target)
    except AnalysisException:
        pass  # this batch range is already compacted
    return upto


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None):
    """Start a stateful stream with its state on the executors' disks, in ``partitions`` parts.

    A state that grows with the table does not fit in memory.  Both choices are fixed for the life of a checkpoint;
    without ``partitions`` Spark takes ``spark.sql.shuffle.partitions``.  What the session itself sets for state
    stores is kept, and settings are changed only around the start call and then restored.
    """
    wanted = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    if partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
