"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns through a one-row generator.

    A filter on a plain computed column is pushed down with the computation inlined,
    below repartitions and projections, so the work (a JSON parse, an AES decryption)
    would run in the filter and again in the projection, and before any spreading of
    the input.  Columns produced by a generator are computed once, where they are
    placed, and filters on them stay above.
    """
    row = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(row)))
