"""Labelled rows for training the document scorers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` parts dealt out by its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of up to ``rows`` labelled documents
    that meet ``keep``, picked by a hash of their id.

    The picked ids are at most ``rows``, so they are broadcast and the documents
    stay where they are.  Of repeated labels the highest counts; ids or labels
    that are null are left out."""
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & keep)
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
