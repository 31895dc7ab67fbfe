"""Exact duplicates, against a digest index that outlives the job.

The index is a Parquet table of (digest, keep_id), one row per text seen, bucketed and sorted by digest.  A
new batch is reduced to one row per text, merge-anti-joined with the index and appended: only the
batch is shuffled, never what is stored.  All of it is DataFrame code that runs inside the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.frames import stored

HOT_GROUPS = 1000  # at most so many groups can each hold more than a thousandth of all rows


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in UTF-8; a null one counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """The texts seen so far, in ``folder``, which a later session can open again.

    ``buckets`` is fixed when the index is made (default: the session's shuffle partitions, so that a batch
    meets the index without another shuffle) and read from the folder afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        settings = f"{self.folder}/settings"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # An index that exists keeps its own number: the first one written counts.
        spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("ignore").parquet(settings)
        self.buckets = spark.read.parquet(settings).first()["buckets"]
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/digests'"
        )

    def digests(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, batch: DataFrame) -> None:
        """Take in ``batch`` (doc_id, digest): the texts that are new, each kept by its largest doc_id.
        Adding a batch again changes nothing.  Rows without a doc_id keep no text."""
        new = batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id")).filter("keep_id IS NOT NULL")
        new = stored(new, "batch-digests")  # else Spark joins all rows of the batch before it groups them
        new = new.join(self.digests().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").write.insertInto(self.table)


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``rows`` with the columns of ``groups`` for their digest.  The few groups that hold a large part of all
    rows are broadcast, so that no task gets all rows of one."""
    hot = groups.filter(F.col("group_size") > total / HOT_GROUPS)
    # A row of a hot group leaves the merge join with the hot group's columns already in place.
    named = hot.select("digest", F.col("keep_id").alias("hot_keep"), F.col("group_size").alias("hot_size"))
    marked = rows.join(F.broadcast(named), "digest", "left")
    once = marked.filter("hot_size IS NOT NULL").withColumnsRenamed({"hot_keep": "keep_id", "hot_size": "group_size"})
    rest = marked.filter("hot_size IS NULL").drop("hot_keep", "hot_size")
    return once.unionByName(rest.join(groups, "digest", "left"))


def find_exact_duplicates(docs: DataFrame, index: DigestIndex, batches: int = 2) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) repeat a text, in themselves or in what ``index`` holds already.

    Returns per row: doc_id, keep_id (the row that stays), group_size (rows of ``docs`` with the text), kept
    and digest.  Of equal texts the one in the index stays, else the largest doc_id: the table is
    taken in from the highest ids down, as ``batches`` ranges of about equal size.  A null text is
    an empty one.  Rows that repeat doc_id and text are kept or dropped together.  A row without
    a doc_id is dropped if its text is kept elsewhere; if not, it stays with a null keep_id.  Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest("text").alias("digest")), "digests")
    edges = rows.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    edges = sorted({int(edge) for edge in edges}, reverse=True)
    for low, high in zip([*edges, None], [None, *edges]):
        part = F.lit(True) if low is None else F.col("doc_id") > low
        index.add(rows.filter(part if high is None else part & (F.col("doc_id") <= high)))
    groups = rows.groupBy("digest").agg(F.count("*").alias("group_size")).join(index.digests().hint("merge"), "digest", "left")
    found = _with_groups(rows, stored(groups, "digest-groups"), rows.count())
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
