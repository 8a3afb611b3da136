"""Helpers shared by the text operators: table access and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 4 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            target: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``target`` bytes of ``column``.

    Very long texts end up in a batch of their own; no row is cut or dropped.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // target
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(int(start), int(end - start))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all columns but ``doc_id`` and ``text`` that clash with no operator's own."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"column {i}" for i, name in enumerate(docs.columns)))


def offsets(lengths) -> np.ndarray:
    """Arrow list offsets of consecutive lists with these lengths."""
    out = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=out[1:])
    return out
