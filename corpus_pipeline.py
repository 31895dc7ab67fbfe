"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.  Its result is
written as Parquet and read again before the next one starts, so a lost executor costs one stage at
most.  All stages but the last return the columns of the documents they were given.  The stages lower the
number of rows that Spark hands to Python at once, for the whole session, as documents can be long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language_id, line_dedup, near_dedup, packing
from marquee.llm.frames import free_name, read_table, send_few_rows, stored
from marquee.llm.queries import tokenizer_file


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for those whose id is in what ``rejected`` returns for their (doc_id, text).  Rows without a
    doc_id take part under ids above all others, stored so that they stay the same."""
    own, name = free_name(docs, "own_id"), free_name(docs, "rejected_id")
    known = F.col("doc_id").cast("long")
    rows = docs.withColumn(own, known)
    if not docs.filter(known.isNull()).isEmpty():
        above = max(docs.agg(F.max(known)).first()[0] or 0, 0) + 1
        rows = stored(docs.withColumn(own, F.coalesce(known, F.monotonically_increasing_id() + above)), "identified")
    found = rejected(rows.select(F.col(own).alias("doc_id"), "text")).select(F.col("doc_id").alias(name))
    return rows.join(found, F.col(own) == F.col(name), "left_anti").drop(own)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no one language makes up half of."""
    send_few_rows(spark)
    name = free_name(docs, "language")
    found = language_id.identify(docs, language_id.train(docs), result=name)
    return found.filter((F.col(f"{name}.lang") != language_id.UNDETERMINED) & (F.col(f"{name}.score") >= 0.5)).drop(name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; documents left without text go."""
    send_few_rows(spark)
    name = free_name(docs, "lines")
    found = line_dedup.drop_repeated_lines(docs, result=name)
    changed = found.withColumn("text", F.when(F.col(f"{name}.n_dropped") > 0, F.col(f"{name}.text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col(f"{name}.n_dropped") > 0, length).otherwise(F.col("n_chars")))
    return changed.filter((F.col(f"{name}.n_dropped") == 0) | F.col("text").rlike(r"\S")).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    send_few_rows(spark)
    return _without(docs, lambda rows: near_dedup.group_near_duplicates(rows).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or the whole of a shorter one."""
    send_few_rows(spark)
    items = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: decontamination.find_contamination(rows, items).filter("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    send_few_rows(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
