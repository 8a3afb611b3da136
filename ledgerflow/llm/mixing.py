"""Mix the sources of a corpus by weight, to an exact number of words for each source.

Sources get their share of the corpus' words by weight, but no more than ``MOST_EPOCHS`` times what
they hold; what a source can't use goes to the others by weight.  A source's documents are put in
random order by a hash of their ids.  The mix takes the whole order as often as the budget allows,
then its beginning up to the last word of the budget, so the document at the cut is taken in part.

The order is cut into ranges, and words before each range are summed over the ranges
(``running_total``), so a source with most of the rows spreads over all tasks.  One row for each
source is all that a single task sees.

Rows without a source form a source of their own, the last one.  Documents without words, and null
texts, count as empty: they are listed, and nothing is taken of them.  Repeated rows are taken as
rows of their own.  Runs over the same rows agree, whatever their partitions.  Other columns are
left out, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import table
from ledgerflow.operators.ordered import running_total

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# How often a document may be taken.
MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source, source_size`` and ``target``, the words that the mix should take of each source.

    A source takes ``weight * level`` words or all it may, whichever is less, at the level where
    the targets add up to all words.  With the sources in order of the level that they can bear,
    that is the highest of the levels that result when all sources before one take all they may.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    most = F.col("source_size") * most_epochs
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
            .withColumn("level", (F.sum("source_size").over(everywhere) - spent) / sharing)
            .select("source", "source_size",
                    F.least(most.cast("double"), F.col("weight") * F.max("level").over(everywhere)).alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
        slices: int | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words the mix takes of each document.

    ``taken`` counts repeats: 250 of a document of 100 words means twice all of it, and its first 50.
    """
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit("mix"), "doc_id").alias("place")).checkpoint()
    targets = source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "of")
    ordered = running_total(sizes, "source", ["place", "doc_id", "size"], "size", slices)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.coalesce("total_before", F.lit(0))
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).alias("taken")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix of all sources takes of it."""
    return mix(table(spark, tables_dir, "documents"))
