"""Sinks: print lines where the data lives, and write text or parquet outputs.

``print_lines`` prints on the executors that hold the rows, one line per row, the way
a stream processor's print sink writes to its workers' stdout.  Nothing is gathered
on the driver, so it works for any number of rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def print_lines(df: DataFrame, line: Column | str) -> None:
    """Print one text line per row on the executors (Arrow batches, no per-row Python UDF)."""
    col = F.col(line) if isinstance(line, str) else line

    # Defined here so that it travels to the executors by value, with no import there.
    def print_batches(batches):
        for batch in batches:
            values = batch.column(0).to_pylist()
            if values:
                sys.stdout.write("\n".join("null" if v is None else v for v in values) + "\n")
        sys.stdout.flush()
        return iter(())

    (df.select(col.cast("string").alias("line"))
     .mapInArrow(print_batches, "line string")
     .write.format("noop").mode("overwrite").save())


def write_lines(df: DataFrame, line: Column | str, path: str, partition_by: list[str] | None = None) -> None:
    """Write one text line per row to ``path`` as headerless text files, replacing
    earlier output there."""
    col = F.col(line) if isinstance(line, str) else line
    extra = partition_by or []
    writer = df.select(col.alias("value"), *extra).write.mode("overwrite")
    if extra:
        writer = writer.partitionBy(*extra)
    writer.text(path)
