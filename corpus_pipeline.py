"""Prepare the documents table for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept:
documents of poor quality go, one of each class of similar documents stays, text that
occurred earlier is cut out, documents that mostly repeat benchmark items go, long repeats of
them are cut out of the others, and the rest is encoded.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, jaccard, quality, suffix_array
from ledgerflow.llm.common import table
from ledgerflow.session import job_folder

NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY = 5, 80


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.train(docs, table(spark, tables_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    classes = jaccard.similar_documents(docs, NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY)
    repeated = classes.where("component_id < doc_id").select(F.col("doc_id").alias("repeated"))
    return docs.join(repeated, F.col("doc_id") == F.col("repeated"), "left_anti")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(suffix_array.shorten(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(decontamination.decontaminate(docs, table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
