"""Payment memos: tokens at single spaces and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import space_tokens


def memo_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, pos, token``: one row per token, ``pos`` counted from 1."""
    return (lines.select("line_id", F.posexplode(space_tokens(F.col("text"))).alias("p", "token"))
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token"))


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all tokens; a map-side partial count runs before the shuffle."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
