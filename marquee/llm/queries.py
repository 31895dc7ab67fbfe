"""The operators applied to whole tables of a folder, with production parameters.

Each function takes (spark, folder), where the folder holds ``documents.parquet``, ``benchmark.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.  Tokenizer files come from the folder
named by TOKENIZER_DIR; the driver reads them and sends their content to the tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination, exact_dedup, language_id, line_dedup, lm_scoring, near_dedup, packing, quality,
    topk_search, warc,
)
from marquee.llm.frames import read_table
from marquee.session import fresh_dir


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def is_held_out(folds: int) -> Column:
    """True for the documents in the first of ``folds`` parts by a checksum of their doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a subword lattice model learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    scores = lm_scoring.score_documents(docs, ~is_held_out(10), tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", is_held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the lines it had and lost to earlier documents, and a digest of what stays."""
    docs = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.filter(~is_held_out(5)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(5).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, by a model learned from labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    field = quality.train(docs.join(labels, "doc_id").filter(~is_held_out(5)))
    scored = quality.score_quality(docs, field, "score")
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), "embedding")
    return topk_search.top_k(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles agree by 80 percent."""
    return near_dedup.group_near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared checkpoint folder and read back from there."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    records = warc.read_archives(archives, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat a text word for word, by a digest index made in the shared checkpoint folder."""
    index = exact_dedup.DigestIndex(spark, fresh_dir(spark, "digest-index"))
    found = exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
