"""Memo token and word-count queries over ``memo_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import memos as M
from ledgerflow.plans.common import keep
from ledgerflow.sinks import print_lines
from ledgerflow.sources.tables import read_table


def memo_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.memo_tokens(read_table(spark, tables_dir, "memo_lines"))


def memo_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all memo lines, each printed as ``(word,count)``."""
    counts = keep(spark, M.word_count(memo_tokens(spark, tables_dir)), "memo_word_count")
    print_lines(counts, F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"),
                                 F.lit(")")))
    return counts


# Reference SQL (DuckDB): tokens at single spaces, trailing empty tokens dropped.
MEMO_TOKENS_SQL = """
WITH split AS (
  SELECT line_id,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM memo_lines WHERE text IS NOT NULL
)
SELECT line_id, unnest(generate_series(1, len(toks)))::INTEGER AS pos, unnest(toks) AS token FROM split
"""
WORD_COUNTS_SQL = f"SELECT token AS word, COUNT(*)::BIGINT AS count FROM ({MEMO_TOKENS_SQL}) GROUP BY token"
