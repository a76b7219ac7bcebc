"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.membership import possible_members

# Labelled documents that a model is fitted on at most.
MOST_LABELLED = 10_000


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Text and label columns of at most ``most`` documents, chosen by a hash of doc_id.

    Labels without a doc_id, or with a null in any column, are left out.  Of several labels for one
    document the smallest counts, so contradicting ones give the same sample in every run.
    """
    values = [c for c in labels.columns if c != "doc_id"]
    chosen = (labels.dropna().groupBy("doc_id").agg(F.min(F.struct(*values)).alias("_label")).select("doc_id", "_label.*")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = documents.select("doc_id", "text").where("text is not null")
    return possible_members(texts, chosen, ["doc_id"]).join(F.broadcast(chosen), "doc_id")
