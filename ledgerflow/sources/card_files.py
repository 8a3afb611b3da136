"""Headerless, unquoted card CSV files read as text lines.

Spark's CSV reader turns an empty field into null; card files need ``''`` and a missing
field (null) kept apart, so files are read as text and split by position.  Large files are
split over tasks like any text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_card_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` for every line of the files under ``path``, empty ones included."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("line"))
