"""Benchmark decontamination: find words of documents that repeat benchmark items.

A generalised suffix automaton holds every item's normalised words.  Training words stream
through it while it tracks the longest match that ends at each word, so every occurrence of
an item window (``window`` consecutive words, or the whole of a shorter item) is found in
one pass.  The items are cut into blocks of bounded size; each block has an automaton of its
own and sees all documents, so a larger benchmark costs more passes and no more memory.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased.  ``decontaminate`` drops documents that mostly repeat items, and cuts runs of
``CUT_WORDS`` hit words or more out of all others.  Null or empty texts have no words, hit nothing and stay clean.  Items without
words have no window.  Repeated item ids count as one item; null item ids are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, plainly_named, table
from ledgerflow.session import job_folder

WINDOW = 13
BLOCK_BYTES = 4 << 20
# Hit words times this bound reach the document's words in a contaminated document.
COVERAGE = 20
# Shorter runs of hit words, such as items of a word or two, stay in a document that is kept.
CUT_WORDS = 8
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

MATCHES = "doc_id long, n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


class SuffixAutomaton:
    """All word sequences of the items, with the items that hold each window."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        parsed = [(name, [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)])
                  for name, text in items]
        for _, sequence in parsed:
            last = 0
            for word in sequence:
                last = self.extend(last, word)
        self.shortest = min([min(len(s), window) for _, s in parsed if s], default=window)
        self.within: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for name, sequence in parsed:
            state = 0
            for i, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if i >= window:
                    self.within.setdefault(self.window_state(state), set()).add(name)
            if 0 < len(sequence) < window:
                self.whole.setdefault(state, []).append((len(sequence), name))

    def state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(arcs)
        return len(self.length) - 1

    def split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds no sequence longer than those ending here."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self.state(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self.split(last, word)
        new = self.state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of hit words, and the items whose windows occur."""
        ids = np.fromiter(map(self.ids.get, text, iter(lambda: 0, 1)), np.int32, len(text))
        edges = np.flatnonzero(np.diff(ids > 0, prepend=False, append=False)).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        found: set[str] = set()

        def hit(last: int, size: int) -> None:
            first = last - size + 1
            while spans and spans[-1][1] >= first - 1:
                first = min(first, spans.pop()[0])
            spans.append((first, last))

        # A match can't cross a word that no item has.
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest]:
            state = length = 0
            for at, word in enumerate(ids[start:end].tolist(), int(start)):
                while word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state, length = self.next[state][word], length + 1
                if length >= self.window:
                    found |= self.within[self.window_state(state)]
                    hit(at, self.window)
                above = state if self.whole else 0
                while above:
                    for size, name in self.whole.get(above, ()):
                        if size <= length:
                            found.add(name)
                            hit(at, size)
                    above = self.link[above]
        return spans, found


@lru_cache(maxsize=1)
def automaton_of(items: tuple[tuple[str, str], ...], window: int) -> SuffixAutomaton:
    """One automaton for each worker process, whatever the number of its tasks."""
    return SuffixAutomaton(items, window)


def match_block(docs: DataFrame, items: tuple[tuple[str, str], ...], window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(items, window)
        for batch in bounded(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = words(text)
                spans, names = automaton.matches(found)
                rows.append((doc, len(found), [{"first": a, "last": b} for a, b in spans], sorted(names)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])),
                    pa.list_(pa.string())), strict=True)], ["doc_id", "n_words", "spans", "items"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, MATCHES)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document: its number of words, the hit spans and the items that hit it.

    Spans count words from 0 and include both ends; spans of different blocks may overlap.
    ``doc_id`` must be unique when the benchmark needs more than one block.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1

    def matches(block: int) -> DataFrame:
        # A block is of bounded size, whatever the benchmark's.
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        return match_block(docs, tuple(sorted(map(tuple, held))), window)

    if blocks == 1:
        return matches(0)
    # Each is written before the next one is read, so that only one is held at a time.
    per_block = [matches(block).checkpoint() for block in range(blocks)]
    return reduce(DataFrame.unionAll, per_block).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))


def covered(spans) -> F.Column:
    """Number of words in the union of spans."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last")),
        lambda sofar, span: F.struct(
            (sofar.n + F.greatest(F.lit(0), span.last - F.greatest(sofar.last, span.first - 1))).cast("long").alias("n"),
            F.greatest(sofar.last, span.last).alias("last")),
        lambda sofar: sofar.n)


def cut(text: str | None, spans: list | None) -> str | None:
    """The text without its runs of ``CUT_WORDS`` hit words or more."""
    if text is None or not spans:
        return text
    runs: list[list[int]] = []
    for first, last in sorted((span["first"], span["last"]) for span in spans):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    data = text.encode()
    places = [word.span() for word in re.finditer(rb"[^ ]+", data.translate(LOWER))]
    kept, at = [], 0
    for first, last in runs:
        if last - first + 1 >= CUT_WORDS:
            kept.append(data[at:places[first][0]])
            at = places[last][1]
    return b"".join([*kept, data[at:]]).decode()


def reaches_limit() -> F.Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, and without long runs of hit words in the others."""
    # Matches depend on the text alone, so documents find theirs by its hash, whatever their ids.
    key = F.xxhash64(F.col("text").cast("string"))
    found = benchmark_matches(docs.select(key.alias("doc_id"), "text"), benchmark).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("key"), "n_words", "spans", covered(F.col("spans")).alias("n_hit")).dropDuplicates(["key"])
    # Few texts hit an item.  Once theirs are written, Spark sees their size, and leaves the others where
    # they are if it is small.
    folder = f"{job_folder(docs.sparkSession, 'benchmark_matches')}/found"
    found.select("key", "spans", reaches_limit().alias("contaminated")).write.parquet(folder)
    plain = plainly_named(docs).withColumn("key", key)
    kept = plain.join(docs.sparkSession.read.parquet(folder), "key", "left").where("contaminated IS NOT TRUE")
    hit = F.when(F.col("spans").isNotNull(), F.col("text"))
    shortened = F.coalesce(F.udf(cut, "string", useArrow=True)(hit, "spans"), "text")
    return kept.withColumn("text", shortened).select(*(f"`{name}`" for name in plain.columns[:-1])).toDF(*docs.columns)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination verdict for each document: hit words reach a twentieth of its words."""
    found = benchmark_matches(docs, benchmark).withColumn("n_hit", covered(F.col("spans")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        reaches_limit().alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
