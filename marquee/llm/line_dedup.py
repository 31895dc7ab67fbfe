"""Drop lines that an earlier document already holds, with levelled sorted runs of line hashes.

The index of lines seen so far is a set of runs: tables of (line hash, first document), sorted by
hash.  A batch of documents is merge-anti-joined with every run; what is left is new and
becomes a run of its own.  When a level has collected enough runs they are merged into one run
of the next level, so the number of runs to join with stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.frames import free_name, stored

_BLANKS = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _key(line: Column) -> Column:
    """``line`` without the white space around it, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)  # lower() is much faster, but changes other letters as well
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _CAPITALS.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hash of each long enough line of documents that have a doc_id: line, doc_id, version (a hash of the whole
    text, which tells rows of one doc_id apart) and place (from 0)."""
    known = docs.filter(F.col("doc_id").isNotNull())
    lines = known.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("place", "own"))
    keys = lines.select("doc_id", "version", "place", _key(F.col("own")).alias("key")).filter(F.length("key") >= min_chars)
    return keys.select(F.unhex(F.md5("key")).alias("line"), "doc_id", "version", "place")


class LineRuns:
    """The index of lines seen.  Batches must come in ascending order of doc_id for a line to belong
    to the smallest doc_id that holds it."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of one batch: those no run holds yet, with their first document."""
        new = lines.groupBy("line").agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs():
            new = new.join(run.select("line").hint("merge"), "line", "left_anti")
        self._keep(new, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            merged = runs[0]
            for other in runs[1:]:
                merged = merged.union(other)
            self._keep(merged.repartition("line"), level + 1)

    def owners(self) -> DataFrame:
        """Every line seen, once, with the document it belongs to."""
        runs = self.runs()
        out = runs[0]
        for run in runs[1:]:
            out = out.union(run)
        return out


def _cut(text: Column, lost: Column) -> Column:
    """The struct of a text that loses the lines at the places ``lost``."""

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
        kept = F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")
        return F.struct(kept.alias("text"), F.size(lines).cast("long").alias("n_lines"), F.size(lost).cast("long").alias("n_dropped"))

    return F.transform(F.array(_lines(text)), rest)[0]  # as an argument the lines are split once, not for every place


def _whole() -> Column:
    """The struct of a text that loses no line."""
    text = F.coalesce("text", F.lit(""))
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.struct(text.alias("text"), (breaks + 1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))


def drop_repeated_lines(
    docs: DataFrame, batches: int = 4, min_chars: int = 10, result: str = "lines"
) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one more column ``result``: a struct of text
    (the lines that stay, joined by newlines), n_lines (before) and n_dropped.

    Lines are compared without the white space around them and without regard to the case of A-Z.  A
    line of at least ``min_chars`` characters stays only in the smallest doc_id that holds it, there
    with all its repeats; shorter ones always stay.  A null or empty text is one empty line.  Rows that
    share a doc_id count as one document; rows without one keep every line and own none.  The table is
    taken in as ``batches`` ranges of doc_id of about equal size.
    """
    lines = stored(line_hashes(docs, min_chars), "lines")
    edges = lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    edges = sorted({int(e) for e in edges})
    index = LineRuns(docs.sparkSession)
    for low, high in zip([None, *edges], [*edges, None]):
        part: Column = F.lit(True)
        if low is not None:
            part &= F.col("doc_id") > low
        if high is not None:
            part &= F.col("doc_id") <= high
        index.add(lines.filter(part))
    lost_name, id_name, version_name = (free_name(docs, name) for name in ("lost_lines", "lost_from", "lost_version"))
    lost = (
        lines.join(index.owners(), ["line", "doc_id"], "left_anti")
        .groupBy(F.col("doc_id").alias(id_name), F.col("version").alias(version_name))
        .agg(F.collect_set("place").alias(lost_name))
    )
    same = (F.col("doc_id") == F.col(id_name)) & (F.xxhash64("text") == F.col(version_name))
    return (
        docs.join(lost.hint("shuffle_hash"), same, "left")  # a few bytes for each lost line, so that texts need no sorting
        .withColumn(result, F.when(F.col(lost_name).isNotNull(), _cut(F.col("text"), F.col(lost_name))).otherwise(_whole()))
        .drop(lost_name, id_name, version_name)
    )
