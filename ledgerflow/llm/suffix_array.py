"""Remove byte strings that occurred earlier, found with suffix arrays.

The suffix array of a shard grows by bucket-pointer refinement: suffixes start in buckets by
their first 8 bytes; a bucket is then refined by sorting its suffixes on the bucket pointers
at a later offset, which doubles the known depth, and later steps reuse the new pointers.
Buckets of one suffix are done.  At the depth of the window, a bucket holds all places of one
string.

Null and empty texts have no bytes and lose none.  A repeated row, with equal ``doc_id``, is
the same document and doesn't repeat itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import plainly_named, table
from ledgerflow.llm.repeats import Shard, Symbols, removal, repeated_spans, without_repeats

LEAST_BYTES, GRAM, FIRST_DEPTH = 100, 24, 8


def read_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def bucket_pointers(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, where the bucket of its first ``depth`` bytes begins; and those that share one."""
    n, known = len(text), min(FIRST_DEPTH, depth)
    code = np.zeros(n, np.uint64)
    for i in range(known):
        code <<= np.uint64(8)
        code[:n - i] |= text[i:]
    order = np.argsort(code, kind="stable")
    pointer = np.empty(n, np.int64)
    starts = np.flatnonzero(np.diff(code[order], prepend=~code[order[:1]]))
    sizes = np.diff(starts, append=n)
    pointer[order] = np.repeat(starts, sizes)
    shared = order[np.repeat(sizes, sizes) > 1]
    while known < depth and len(shared):
        step = min(known, depth - known)
        later = np.where(shared + step < n, pointer[np.minimum(shared + step, n - 1)] + 1, 0)
        key = pointer[shared] << 32 | later
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        bucket = np.flatnonzero(np.diff(key >> 32, prepend=-1))
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(starts, append=len(key))
        # A part of a bucket begins as far into it as its suffixes stand in the new order.
        inside = starts - bucket[np.searchsorted(bucket, starts, "right") - 1]
        pointer[shared] = np.repeat((key[starts] >> 32) + inside, sizes)
        shared = shared[np.repeat(sizes, sizes) > 1]
        known += step
    return pointer, shared


def repeats(shard: Shard, window: int) -> np.ndarray:
    """Places whose window starts at an earlier place too, in this or an earlier document."""
    pointer, shared = bucket_pointers(shard.text, window)
    shared = np.sort(shared[shard.whole[shared]])
    marked = np.zeros(len(shard.text), bool)
    _, first, bucket = np.unique(pointer[shared], return_index=True, return_inverse=True)
    earliest = shared[first][bucket]
    marked[shared] = (shard.doc[earliest] != shard.doc[shared]) | (shard.place[earliest] != shard.place[shared])
    return marked


def strip(text: str, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    data = read_bytes(text)
    removed = removal(len(data), spans)
    return len(data), int(removed.sum()), int((np.diff(removed, prepend=False) & removed).sum()), data[~removed].tobytes()


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    return repeated_spans(docs, Symbols(read_bytes, window, min(GRAM, window)), repeats)


def remove_repeated_bytes(docs: DataFrame, window: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    A removed byte lies in a string of ``window`` bytes that also starts earlier, in a smaller
    ``doc_id`` or further ahead in the same document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return without_repeats(docs, find_repeats(docs, window), strip,
                           "n_bytes long, n_removed long, n_spans long, kept binary")


def shorten(docs: DataFrame, window: int = LEAST_BYTES) -> DataFrame:
    """The documents with all their columns, and without repeated bytes in ``text``.

    Of a character that a removed string cuts apart, the rest goes too.
    """
    def shortened(text: str, spans: list[dict] | None) -> tuple[str]:
        return (strip(text, spans)[-1].decode(errors="ignore") if spans else text,)

    plain = plainly_named(docs)
    return without_repeats(plain, find_repeats(plain, window), shortened, "text string").select(
        *(f"`{name}`" for name in plain.columns)).toDF(*docs.columns)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_repeated_bytes(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
