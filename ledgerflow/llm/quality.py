"""Quality classifier: histogram gradient-boosted trees over document statistics.

Every document is reduced to a few statistics of its bytes, words and lines.  The trees are
grown from at most ``EXAMPLES`` labelled rows on binned statistics, then flattened into
arrays in which the children of node i are 2i+1 and 2i+2, so numpy walks all trees of a
batch at once.

Null and empty texts have all statistics 0 and get the score of such a document.  With no
labelled rows of both kinds the score is their share of good ones, 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, plainly_named, table
from ledgerflow.llm.labels import examples, held_out

# The model learns from at most this many labelled rows.
EXAMPLES = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 4, 64, 0.15, 1.0
GOOD = 0.5
# Bytes counted together, each as a share of all bytes; 'other' is what lies beyond ASCII.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n",
           "stop": b".,;:", "loud": b"!?", "sign": b"#*$%&@~^=+", "bar": b"|<>[]{}_\\/", "other": bytes(range(128, 256))}
MEMBERS = np.array([[b in members for members in CLASSES.values()] for b in range(256)], dtype=np.float64)
STATISTICS = len(CLASSES) + 8


def statistics(text: str | None) -> np.ndarray:
    """The numbers that the model sees of a document."""
    if not text:
        return np.zeros(STATISTICS)
    data, words, lines = text.encode(), text.split(), [x for x in text.split("\n") if x.strip()]
    n, n_lines = max(len(words), 1), max(len(lines), 1)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ MEMBERS / len(data)
    return np.array([*shares, np.log1p(n), np.log1p(n_lines), len(data) / n, len(set(words)) / n,
                     len(set(lines)) / n_lines, sum(map(eq, words, words[1:])) / n, n / n_lines,
                     max(map(len, words), default=0)])


@dataclass
class Trees:
    """Boosted trees of one depth, flattened: a row for each tree, a column for each node."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.feature))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
        inner = self.feature.shape[1]
        while len(self.feature) and node[0, 0] < inner:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.base + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def best_split(bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[float, int, int]:
    """Gain, feature and last bin on the left of the best cut of these rows."""
    best = (1e-9, 0, BINS)
    for f in range(bins.shape[1]):
        gl, hl = (np.cumsum(np.bincount(bins[:, f], v, BINS))[:-1] for v in (g, h))
        gr, hr = g.sum() - gl, h.sum() - hl
        gain = gl ** 2 / (hl + 1) + gr ** 2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
        gain[(hl < LEAST_WEIGHT) | (hr < LEAST_WEIGHT)] = 0
        if gain.max() > best[0]:
            best = (float(gain.max()), f, int(gain.argmax()))
    return best


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Grow the trees; a node that no cut improves sends all its rows left."""
    inner = 2 ** DEPTH - 1
    share = (y.sum() + 1) / (len(y) + 2)
    trees = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, n)) for n in (inner, inner, inner + 1)))
    if len(np.unique(y)) < 2:
        return trees
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    total, grown = np.full(len(y), trees.base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            gain, f, last = best_split(bins[rows], g[rows], h[rows]) if len(rows) > 1 else (0, 0, BINS)
            if last < len(cuts[f]):
                feature[i], limit[i] = f, cuts[f][last]
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > limit[i])
        leaves = node - inner
        leaf = RATE * np.bincount(leaves, g, inner + 1) / (np.bincount(leaves, h, inner + 1) + 1)
        total += leaf[leaves]
        grown.append((feature, limit, leaf))
    trees.feature, trees.limit, trees.leaf = map(np.stack, zip(*grown, strict=True))
    return trees


def train(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> Trees:
    """The model for these labels; ``docs`` gives the texts of the labelled rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = [statistics(text).tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows)],
                                             ["doc_id", "label", "x"])

    rows = examples(docs, labels, "quality", limit).mapInArrow(
        run, "doc_id long, label int, x array<double>").toPandas().sort_values("doc_id")
    return fit(np.array(rows.x.tolist()).reshape(-1, STATISTICS), (rows.label.to_numpy() > 0).astype(float))


def score_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood that a document is of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            x = np.stack([statistics(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(docs: DataFrame, trees: Trees, least: float = GOOD) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            x = np.stack([statistics(text) for text in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(trees.score(x) >= least))

    plain = plainly_named(docs)
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    scores = score_documents(docs, train(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
