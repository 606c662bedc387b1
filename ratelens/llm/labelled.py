"""Labelled documents to learn from, and the folds that keep some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learned from. A null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, folds: int, fold: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``size`` labelled documents outside the held-out fold.

    Documents are chosen by a hash of their id, so the choice is the same on every run. Only ids and labels
    of the chosen ones are broadcast, so ``size`` bounds that. A document with several labels counts as 1 if any is 1.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
