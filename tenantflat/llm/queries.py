"""The text operators applied to the tables of a folder.

Each function takes ``(spark, source_root)``, where ``source_root`` has one
Parquet table for each name (``documents.parquet``, ...), works on all rows
and whole texts, and returns one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.llm import (archives, decontamination, infilling, licences, lines, packing, passages, pieces,
                            quality, rules, sharding, similarity)
from tenantflat.session import new_run_dir

SHARDS = 40


PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE = 2048  # tokens


def piece_vocabulary(tokenizers: str | None = None) -> pieces.Vocabulary:
    """The piece vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")


def training_shards(spark: SparkSession, source_root: str) -> DataFrame:
    """Shuffled shard and slot of every document, equal in rows.

    ``size`` is what a stored document takes: its UTF-8 bytes and 16 for its header.
    """
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, source_root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.assign_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, source_root: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, source_root, "documents"),
                                          _table(spark, source_root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, source_root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that recur anywhere."""
    left = passages.remove_passages(_table(spark, source_root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similarity.similar_documents(_table(spark, source_root, "documents"))


def quality_rules(spark: SparkSession, source_root: str) -> DataFrame:
    """Rule statistics of each document, and whether rules and isolation forest keep it."""
    return rules.judge(_table(spark, source_root, "documents"), _table(spark, source_root, "labels"))


def quality_grades(spark: SparkSession, source_root: str) -> DataFrame:
    """Expected grade of each document, and whether it is good enough to train on."""
    return quality.grade_documents(_table(spark, source_root, "documents"),
                                   quality.graded(_table(spark, source_root, "labels")))


def licence_notices(spark: SparkSession, source_root: str) -> DataFrame:
    """Every licence notice in the documents, with its line."""
    return licences.find_licences(_table(spark, source_root, "documents"))


def repeated_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """What is left of each document without blocks of lines that occurred before."""
    left = lines.remove_repeated_lines(_table(spark, source_root, "documents"))
    return left.select("doc_id", F.length("text").cast("long").alias("n_chars_left"),
                       F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, source_root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder; their records, read back."""
    folder = new_run_dir(spark, "archives")
    archives.write_archives(_table(spark, source_root, "pages"), folder)
    return archives.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, source_root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of each document, its best score, and the next best segmentations."""
    return pieces.encode(_table(spark, source_root, "documents"), piece_vocabulary(tokenizers))


def packed_documents(spark: SparkSession, source_root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go when all are packed into training sequences."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.tokenize(_table(spark, source_root, "documents"), tokenizer, SEQUENCE)
    return packing.pack(pieces.drop("ids"), SEQUENCE)


def infilled_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Digests of the documents with their middle moved to the end, and of the texts restored from these."""
    restored = infilling.restore(infilling.fill_in_middle(_table(spark, source_root, "documents")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("text", 256).alias("restored_sha256"))
