"""Labelled examples for the classifiers, and the fold that they never learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id") -> F.Column:
    """Whether a document belongs to the third whose labels are kept for tests."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def examples(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled rows outside that third.

    The rows are those with the smallest hash of their id, the same in every run.  Rows
    without a label or an id are left out; of repeated labels the larger one counts.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
              .where(~held_out()).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` pairs of numbers are broadcast, whatever the size of the tables.
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id")
