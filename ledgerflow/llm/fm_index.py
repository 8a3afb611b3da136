"""Remove word passages that an earlier document has, found with compressed FM-indexes.

Each shard of candidate text gets an index over its word grams: a window of ``window`` words
is ``STEPS`` grams, one after another, so a backward search takes that many steps.  The
shard is read once for each offset of a gram, which puts the grams of every window side by
side.  Rows are sorted by ``STEPS`` grams, all that a search of this length can tell apart.
The last column of the sorted rows is kept as a wavelet matrix of packed bits with counts,
and all windows of a batch are searched for at once.  The interval that a search ends with
holds every place of the window, and the least document among them decides.

Words are runs of characters other than ASCII white space and keep their case.  Null and
empty texts have no words and lose none.  A document never repeats itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import table, word_codes
from ledgerflow.llm.repeats import Shard, Symbols, removal, repeated_spans, without_repeats

PASSAGE_WORDS, GRAM, STEPS = 50, 10, 5
QUERIES = 1 << 18


def read_words(text: str) -> np.ndarray:
    return word_codes(text.encode().split())


class Bits:
    """A bit vector in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.words).astype(np.int64)))[:-1].astype(np.int32)
        self.ones = int(np.count_nonzero(bits))
        self.zeros = len(bits) - self.ones

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(int(largest).bit_length(), 1) - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        self.first = self.descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self.descend(symbol, at) - self.first[symbol]


class FmIndex:
    """Finds all places of sequences of up to ``depth`` symbols by backward search.

    The text ends with a 0; patterns hold larger symbols only.
    """

    def __init__(self, text: np.ndarray, depth: int):
        padded = np.append(text, np.zeros(depth, text.dtype))
        self.rows = np.lexsort([padded[i:i + len(text)] for i in range(depth - 1, -1, -1)])
        largest = int(text.max(initial=0))
        self.before = np.cumsum(np.append(0, np.bincount(text, minlength=largest + 1)))
        self.column = WaveletMatrix(text[self.rows - 1], largest)

    def intervals(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows that start with each pattern."""
        symbol = patterns[:, -1]
        low, high = self.before[symbol], self.before[symbol + 1]
        for i in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, i]
            low, high = (self.before[symbol] + self.column.rank(symbol, at) for at in (low, high))
        return low, high


def repeated_grams(shard: Shard, gram: int) -> np.ndarray:
    """A number above 0 for each gram that starts in two places or more, 0 for others."""
    value, n = np.zeros(len(shard.text), np.uint64), len(shard.text)
    for i in range(gram):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value[:n - i] += shard.text[i:] + np.uint64(1)
        value ^= value >> np.uint64(31)
    _, number, count = np.unique(value, return_inverse=True, return_counts=True)
    numbers = np.cumsum(count > 1) * (count > 1)
    return numbers[number]


def repeats(shard: Shard, window: int) -> np.ndarray:
    """Places whose window of words starts in a smaller document too."""
    steps = next(s for s in (STEPS, 2, 1) if window % s == 0)
    gram = window // steps
    grams, n = repeated_grams(shard, gram), len(shard.text)
    by_offset = np.concatenate([np.append(np.arange(i, n, gram), n) for i in range(gram)])
    text = np.append(grams, 0)[by_offset]
    index = FmIndex(text, steps)
    # A window that runs on into the next segment is in no document.
    doc = np.append(np.where(shard.whole, shard.doc, np.iinfo(np.int64).max), np.iinfo(np.int64).max)[by_offset][index.rows]
    whole = np.append(shard.whole, False)[by_offset]
    at = np.flatnonzero(whole & (text > 0))
    for i in range(1, steps):
        at = at[text[at + i] > 0]
    marked = np.zeros(n, bool)
    for start in range(0, len(at), QUERIES):
        places = at[start:start + QUERIES]
        low, high = index.intervals(text[places[:, None] + np.arange(steps)])
        # Intervals of different windows don't overlap, so each is reduced once.
        low, which, bucket = np.unique(low, return_index=True, return_inverse=True)
        bounds = np.stack([low, high[which]], axis=1).ravel()
        least = np.minimum.reduceat(np.append(doc, np.iinfo(np.int64).max), bounds)[::2]
        found = by_offset[places]
        marked[found] = least[bucket] < shard.doc[found]
    return marked


def strip(text: str, spans: list[dict] | None) -> tuple[int, int, str]:
    words = text.encode().split()
    removed = removal(len(words), spans)
    kept = words if not removed.any() else [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone]
    return len(words), int(removed.sum()), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the words ``kept`` of every document.

    A removed word lies in a passage of ``window`` words that also starts in a document with
    a smaller ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = repeated_spans(docs, Symbols(read_words, window, min(GRAM, window)), repeats, across=True)
    return without_repeats(docs, found, strip, "n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
