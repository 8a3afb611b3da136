"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Terms are words and word beginnings that occur significantly more often in toxic examples
than in others.  Words with such a term also share one common term, which brings examples
with different toxic words together, and all further words share a background term, so that
the vector of a document tells how dense its toxic words are.  Examples with equal vectors are merged and keep their votes.
An inverted index holds each term's examples in blocks with the largest weight of each
block: a search visits blocks by their upper bound and stops when no further block can hold
a nearer example, which keeps the result exact.

A score is the share of toxic votes among the nearest examples, weighted by similarity and
drawn towards the overall share; the ids of the very nearest ones are its evidence.  Null and empty
texts have no vector and score the overall share, without evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, table
from ledgerflow.llm.labels import examples, held_out

# The index holds at most this many labelled rows, and weighs at most this many terms.
EXAMPLES, TERMS = 10_000, 2_000
BEGINNINGS = (5, 8)
# Least log-likelihood ratio between a term and the toxic label.
SIGNIFICANCE = 15.0
# Weight of one word outside the terms, of one with a term, and share of the term's own weight.
BACKGROUND, MARKED, OWN = 0.05, 2.0, 0.3
NEAREST, BLOCK, PRIOR_VOTES, SHARPNESS = 25, 256, 0.25, 8
# So many examples are named as evidence; of those with equal vectors the one with the least id.
EVIDENCE = 3
TOXIC = 0.7
words = re.compile(r"\w+").findall


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other examples of a partition hold each term."""
    counts = Counter(), Counter()
    for batch in bounded(batches):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            found = set(words((text or "").lower()))
            counts[label > 0].update(found.union(*({w[:n] + "-" for w in found if len(w) >= n} for n in BEGINNINGS)))
    terms = list(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
        pa.array([c[t] for t in terms], pa.int64()) for c in counts[::-1])], ["term", "toxic", "other"])
    terms = list(counts[0].keys() - counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([0] * len(terms), pa.int64()),
                                      pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "other"])


class Vectors:
    """Turns texts into unit vectors over the chosen terms and the background."""

    def __init__(self, weights: dict[str, float]):
        self.terms = {term: i for i, term in enumerate(weights, 1)}
        self.beginnings = [(n, {t[:-1] for t in weights if len(t) == n + 1 and t[-1] == "-"}) for n in BEGINNINGS]
        self.weights = np.array([BACKGROUND, *(OWN * w for w in weights.values()), MARKED])

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        found = words((text or "").lower())
        if not found:
            return None
        distinct = set(found)
        hits = (distinct & self.terms.keys()).union(*(
            [w for w in distinct if w[:n] in known] for n, known in self.beginnings if known))
        counts = Counter({0: len(found)})
        if hits:
            times = Counter(found)
            for word in hits:
                counts.update({self.terms[t]: times[word] for t in terms_of(word) if t in self.terms})
                counts.update({0: -times[word], len(self.terms) + 1: times[word]})
        terms = np.array(sorted(t for t, n in counts.items() if n))
        values = np.array([counts[t] for t in terms.tolist()]) * self.weights[terms]
        return terms, values / np.sqrt(values @ values)


class NearestExamples:
    """Block-max inverted index over the examples' vectors, with their votes."""

    def __init__(self, vectors: Vectors, rows: list[tuple[int, int, list[int], list[float]]]):
        self.vectors = vectors
        votes: dict[tuple, list[int]] = {}
        named: dict[tuple, int] = {}
        for doc, label, terms, values in rows:
            if terms:
                vector = tuple(terms), tuple(np.round(values, 6))
                votes.setdefault(vector, [0, 0])[label > 0] += 1
                named[vector] = min(doc, named.get(vector, doc))
        # Examples with like terms lie in the same blocks, which makes the bounds tight.
        merged = sorted(votes, key=lambda v: (v[0][int(np.argmax(v[1]))], v))
        self.votes = np.array([votes[v] for v in merged], dtype=float).reshape(-1, 2)
        self.docs = np.array([named[v] for v in merged], dtype=np.int64)
        self.share = sum(label > 0 for _, label, *_ in rows) / max(len(rows), 1)
        self.blocks = -(-len(merged) // BLOCK)
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, (terms, values) in enumerate(merged):
            for term, value in zip(terms, values, strict=True):
                postings.setdefault(term, []).append((i, value))
        self.postings, self.bounds = {}, {}
        self.plain: tuple[float, list[int]] | None = None
        for term, found in postings.items():
            ids, values = np.array([i for i, _ in found]), np.array([v for _, v in found])
            self.postings[term] = ids, values, np.searchsorted(ids, np.arange(self.blocks + 1) * BLOCK)
            self.bounds[term] = np.zeros(self.blocks)
            np.maximum.at(self.bounds[term], ids // BLOCK, values)

    def nearest(self, terms: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest examples; all of those as near as the last one."""
        query = [(*self.postings[t], self.bounds[t], v)
                 for t, v in zip(terms.tolist(), values.tolist(), strict=True) if t in self.postings]
        if not query:
            return np.zeros(0, np.int64), np.zeros(0)
        bound = sum(value * most for *_, most, value in query)
        kept_ids, kept = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if len(kept) >= NEAREST and bound[block] < kept.min() - 1e-9:
                break
            near = np.zeros(BLOCK)
            for ids, weights, starts, _, value in query:
                part = slice(starts[block], starts[block + 1])
                near[ids[part] - block * BLOCK] += value * weights[part]
            found = np.flatnonzero(near)
            kept_ids, kept = np.append(kept_ids, found + block * BLOCK), np.append(kept, near[found])
            if len(kept) > NEAREST:
                least = np.partition(kept, -NEAREST)[-NEAREST] - 1e-9
                kept_ids, kept = kept_ids[kept >= least], kept[kept >= least]
        return kept_ids, kept

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The score of a text, and the ids of the examples nearest to it."""
        vector = self.vectors(text)
        if vector is None:
            return self.share, []
        # Documents without any marked word have one vector, so they are searched for once.
        plain = len(vector[0]) == 1 and not vector[0][0]
        if plain and self.plain is not None:
            return self.plain
        ids, near = self.nearest(*vector)
        weight = near ** SHARPNESS
        other, toxic = weight @ self.votes[ids] if len(ids) else (0.0, 0.0)
        found = (float((toxic + PRIOR_VOTES * self.share) / (toxic + other + PRIOR_VOTES)),
                 self.docs[ids[np.lexsort([self.docs[ids], -near])[:EVIDENCE]]].tolist())
        if plain:
            self.plain = found
        return found


def vectorise(vectors: Vectors, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        rows = [vectors(text) or (np.zeros(0, np.int64), np.zeros(0)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *(
            pa.array([row[i].tolist() for row in rows], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64())))],
            ["doc_id", "label", "terms", "weights"])


def association(n_toxic: int, n_other: int) -> F.Column:
    """Log-likelihood ratio of term and label, 0 where the term is rarer in toxic examples."""
    share = n_toxic / max(n_toxic + n_other, 1)
    toxic, other = F.col("toxic"), F.col("other")

    def part(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    held = toxic + other
    ratio = (part(toxic, held * share) + part(other, held * (1 - share))
             + part(n_toxic - toxic, n_toxic - held * share) + part(n_other - other, n_other - held * (1 - share)))
    return F.when(toxic > held * share, ratio).otherwise(0.0)


def train(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> NearestExamples:
    """The index over at most ``limit`` labelled rows."""
    rows = examples(docs, labels, "toxic", limit)
    sizes = {bool(r.toxic): r["count"] for r in rows.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    counts = rows.select("text", "label").mapInArrow(count_terms, "term string, toxic long, other long").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chosen = (counts.where((F.col("toxic") >= 3) & (association(sizes.get(True, 0), sizes.get(False, 0)) >= SIGNIFICANCE))
              .orderBy(F.desc(F.col("toxic") - F.col("other")), "term").limit(TERMS).collect())
    total = sum(sizes.values())
    vectors = Vectors({r.term: float(np.log(1 + total / (r.toxic + r.other))) for r in chosen})
    found = rows.select("doc_id", "text", "label").mapInArrow(
        partial(vectorise, vectors), "doc_id long, label int, terms array<long>, weights array<double>").collect()
    return NearestExamples(vectors, [tuple(r) for r in found])


def score_documents(docs: DataFrame, index: NearestExamples) -> DataFrame:
    """``doc_id``, ``score``, the likelihood that a document is toxic, and the ids of the ``nearest`` examples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            scores, nearest = zip(*map(index.score, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(nearest, pa.list_(pa.int64()))],
                                             ["doc_id", "score", "nearest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, nearest array<long>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    scores = score_documents(docs, train(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "nearest")
