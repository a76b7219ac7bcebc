"""From raw documents to token ids: the corpus pipeline.

Five stages, each over all documents that the one before kept:

1. quality classifier: abusive and poor documents go;
2. line dedup: blocks of lines that occurred before are cut, and documents
   that have no word left go;
3. near duplicates: of each group of similar documents, the one with the smallest doc_id stays;
4. decontamination: documents that hold a benchmark passage go;
5. pieces: texts become piece ids.

Each stage is written to the cluster's shared folder and read again, so a
failure repeats one stage at most.  Rows that share a doc_id stay or go together, as far as their
texts are equal.  Null texts pass as texts without words until line dedup, where they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.llm import decontamination, lines, membership, pieces, quality, queries, similarity
from tenantflat.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, calls good."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = quality.graded(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.good_documents(docs, labels, rated=documents)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that were in others before; n_chars follows the text."""
    left = lines.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = similarity.similar_documents(docs)
    others = stored(groups.where("component_id != doc_id").select("doc_id"))
    return membership.without_members(docs, others, ["doc_id"])


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids, score and next best segmentations of each document."""
    return pieces.encode(docs, queries.piece_vocabulary())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", not_in_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
