"""N-gram Jaccard join: classes of documents whose word shingles are nearly the same.

The set of a document is cut into so many parts that a partner similar enough must have at
least some parts alike.  Documents with like parts form a group around the first of them.
Within a group, similar documents lie in blocks that store the union of their tokens; the
overlap of a document with a union bounds its overlap with every member, so only blocks that
reach the least overlap are opened.  Blocks whose members are already linked to the document
stay closed too, which spares large groups of copies their many pairs.

Groups of more than ``GROUP`` documents are cut into slices, each in a task of its own and each
with the group's first document, so that what is linked to it needs no comparison across
slices.  Only documents that are not linked to it are then compared with the other slices.

Equal sets are one node of the join, held by the first document that has them.  Documents
without words have an empty set and are linked with nothing.  Rows with equal ``doc_id`` are
taken for one document; a null id gets a null component unless an equal set has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, table, word_codes
from ledgerflow.operators.components import components

SHINGLE_WORDS, SIMILARITY = 3, 90
GROUP, BLOCK = 500, 32
MARKS = 1 << 26
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(value: np.ndarray) -> np.ndarray:
    value = value * MIX
    value ^= value >> np.uint64(32)
    value *= MIX
    return value ^ value >> np.uint64(29)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words, or of all words if there are fewer."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = word_codes(words)
    size = min(size, len(codes))
    value = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        value = mixed(value + codes[i:i + len(value)])
    return np.unique(value)


def size_classes(similarity: int, largest: int) -> list[int]:
    """Least size of each class: partners are of one class or of neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append((bounds[-1] * 100 // similarity + 1) * 100 // similarity + 1)
    return bounds


def part_keys(tokens: np.ndarray, bounds: list[int], similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of a set, for all size classes that its smallest partners may have.

    Beside each stands a number for its size class and the least count of parts alike.
    """
    own = int(np.searchsorted(bounds, len(tokens), "right")) - 1
    totals, keys, marks = np.append(np.uint64(0), np.cumsum(tokens * MIX | np.uint64(1), dtype=np.uint64)), [], []
    for size_class in range(own - (len(tokens) * similarity <= 100 * (bounds[own] - 1)), own + 1):
        # The most tokens that only one of two partners has; each makes one part differ at most.
        apart = (bounds[size_class + 1] - 1) * (100 - similarity) // similarity
        parts = apart + 1 + (2 + apart // 2 if apart else 0)
        step = np.uint64((2 ** 64 - 1) // parts)
        cuts = np.searchsorted(tokens, np.arange(1, parts, dtype=np.uint64) * step)
        ends = np.concatenate([[0], cuts, [len(tokens)]])
        found = mixed(mixed(np.diff(totals[ends])) + np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 40))
        # Empty parts are alike in unrelated sets; they count only if too few others are left.
        # A partner may leave out its own, so that one part alike has to do then.
        filled = np.diff(ends) > 0
        enough = np.count_nonzero(filled) > apart
        keys.append(found[filled] if enough else found)
        marks.append(np.full(len(keys[-1]), size_class << 40 | (len(keys[-1]) - apart if enough else 1)))
    return np.concatenate(keys), np.concatenate(marks)


class Group:
    """Token sets in blocks with their unions, and which of them are linked."""

    def __init__(self, similarity: int):
        self.similarity = similarity
        self.sets: list[np.ndarray] = []
        self.parent: list[int] = []
        self.blocks: list[tuple[list[int], np.ndarray]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, tokens: np.ndarray) -> None:
        """Link a set with all earlier ones that are similar enough."""
        new = len(self.sets)
        self.sets.append(tokens)
        self.parent.append(new)
        best, most = None, 0
        for at, (members, union) in enumerate(self.blocks):
            overlap = common(tokens, union)
            if overlap * 2 > len(tokens) and overlap > most and len(members) < BLOCK:
                best, most = at, overlap
            if 100 * overlap < self.similarity * len(tokens):
                continue
            for other in members:
                a, b = self.root(new), self.root(other)
                if a != b and self.similar(tokens, self.sets[other]):
                    self.parent[max(a, b)] = min(a, b)
        if best is None:
            self.blocks.append(([new], tokens))
        else:
            members, union = self.blocks[best]
            self.blocks[best] = [*members, new], np.union1d(union, tokens)

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < self.similarity * max(len(a), len(b)):
            return False
        overlap = common(a, b)
        return 100 * overlap >= self.similarity * (len(a) + len(b) - overlap)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of tokens that two sorted sets share."""
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` in ``ids`` and few others, found without a shuffle of ``docs``.

    The ids are marked by hash in bitmaps of ``MARKS`` bits in all, which are broadcast.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bitmaps), (bucket == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)).select(*docs.columns)


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to.

    Two documents are linked when their shingles of ``words`` words have a Jaccard similarity
    of ``similarity`` percent or more.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [shingles(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()),
                pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in found], pa.binary())],
                ["doc_id", "n_shingles", "same"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = size_classes(similarity, 1 << 40)
        for batch in bounded(batches):
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            found = [part_keys(s, bounds, similarity) if len(s) else (s, np.zeros(0, np.int64)) for s in sets]
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found])
            keys, marks = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(rows)),
                                              pa.array(marks)], ["part", "doc_id", "mark"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [shingles(text, words).tobytes() for text in batch.column("text").to_pylist()], pa.binary())], ["doc_id", "tokens"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group, ids = None, None, []

        def links() -> pa.RecordBatch:
            roots = [group.root(i) for i in range(len(ids))]
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([ids[root] for root in roots], pa.int64()),
                pa.array([last[0] if last else None] * len(ids), pa.int64()), pa.array([root > 0 for root in roots], pa.bool_())],
                ["high", "low", "head", "apart"])

        for batch in batches:
            for head, number, doc, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (head, number) != last:
                    yield links()
                    last, group, ids = (head, number), Group(similarity), []
                group.add(np.frombuffer(tokens, np.uint64))
                ids.append(doc)
        yield links()

    def compare(places: DataFrame) -> DataFrame:
        """Links within each slice, and which documents are ``apart`` from the first one there."""
        dealt = places.distinct().join(sets, "doc_id").select("head", "slice", "doc_id", "tokens")
        return dealt.repartition("head", "slice").sortWithinPartitions("head", "slice", "doc_id").mapInArrow(
            link, "high long, low long, head long, apart boolean").checkpoint()

    described = docs.mapInArrow(describe, "doc_id long, n_shingles long, same binary").checkpoint()
    # Grouped by more than the set, so that the last join shuffles both sides and Spark can split a common set.
    firsts = described.dropna().groupBy("same", "n_shingles").agg(F.min("doc_id").alias("first"))
    parts = docs.dropna().mapInArrow(cut, "part long, doc_id long, mark long")
    # A very common set has many parts, which spreads its rows over as many keys.
    alike = Window.partitionBy("part")
    shared = (parts.select("doc_id", "mark", F.min("doc_id").over(alike).alias("head"), F.max("doc_id").over(alike).alias("final"))
              .where("head < final").groupBy("doc_id", "mark", "head").agg(F.count("*").alias("n")))
    # Partners have many parts alike, and most of them under a head that holds its share of those.
    own, least = Window.partitionBy("doc_id", "mark"), F.col("mark").bitwiseAND((1 << 40) - 1)
    near = (shared.withColumns({"all": F.sum("n").over(own), "heads": F.count("*").over(own)})
            .where((F.col("all") >= least) & (F.col("n") * F.col("heads") >= least)).select("head", "doc_id").distinct()
            .join(firsts.select(F.col("first").alias("doc_id")), "doc_id").checkpoint())
    # Grouped by more than the head for the same reason: a head may have very many documents.
    groups = near.groupBy("head", F.col("head") > 0).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1").select(
        "head", "pivot", F.ceil(F.col("n") / GROUP).alias("slices"))
    members = near.join(groups, "head").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
    # Texts are shuffled once, and only those that may have a partner.
    partners = members.select("doc_id").distinct()
    sets = marked(docs, partners).join(partners, "doc_id").mapInArrow(read, "doc_id long, tokens binary").checkpoint()
    every = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    links = compare(members.select("doc_id", "head", F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), every).otherwise(F.array("own"))).alias("slice")))
    sliced = members.where("slices > 1")
    apart = sliced.join(links.where("apart").select("head", F.col("high").alias("doc_id")), ["head", "doc_id"]).checkpoint()
    if not apart.isEmpty():
        # Those apart are cut into chunks of their own, and each chunk meets every slice.
        chunks = apart.groupBy("head", F.col("head") > 0).agg(F.ceil(F.count("*") / GROUP).alias("chunks")).select("head", "chunks")
        chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
        meet = apart.join(chunks, "head").withColumn("at", F.explode(every)).select(
            "doc_id", "head", (F.col("at") * F.col("chunks") + chunk).alias("slice"))
        others = sliced.join(chunks, "head").withColumn("at", F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).select(
            "doc_id", "head", (F.col("own") * F.col("chunks") + F.col("at")).alias("slice"))
        links = links.unionAll(compare(meet.unionAll(others)))
    linked = components(links.select("high", "low"))
    classes = firsts.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "same", F.coalesce("component", "first").alias("component"))
    return described.join(classes, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_documents(table(spark, tables_dir, "documents"))
