"""Find text that repeats across documents, with an exact index over candidate segments.

Every window of ``window`` symbols has an anchor, the gram in it with the least hash.  Equal
windows have equal anchors, so only text around anchors that occur twice can repeat.  Such
text is cut into segments that hold the anchor's windows whole, and is sent to the shard of
the first document with that anchor; anchors in many places get a shard of their own.  An
index over each shard then decides exactly which windows occur earlier.

Where even an anchor's own shard would be large, its places are first compared with the text
around it in the first document that has it.  That settles copies and common passages, with one
row for each stretch.  Windows that differ from it are dealt by the longer text around the anchor
that they have in common, so a phrase that stands in ever more contexts doesn't gather in one task.

A document's rows are found again by ``doc_id``: it must be unique to tell documents apart.
Rows with equal ids count as one document, null ids match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.common import bounded

# Anchors in more places than this are not gathered at their first document.
COMMON = 200
# Anchors in more places than this are compared with the first document that has them.
CROWDED = 2000
# Places of crowded anchors that are compared at once.
COMPARED = 1 << 14
# Symbols that one index holds, unless a single shard has more.
SHARD_SYMBOLS = 1 << 19
POSITION_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Symbols:
    """How a text becomes a sequence of symbols, and how long repeats are found."""

    read: Callable[[str], np.ndarray]
    window: int
    gram: int


@dataclass
class Shard:
    """Segments one after another, ordered by document and place."""

    text: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    whole: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, int, np.ndarray]], window: int) -> Shard:
        rows = sorted(rows, key=lambda row: row[:2])
        sizes = [len(symbols) for *_, symbols in rows]
        within = np.arange(sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return Shard(np.concatenate([symbols for *_, symbols in rows]),
                     np.repeat(np.array([doc for doc, *_ in rows], np.int64), sizes),
                     np.repeat(np.array([start for _, start, _ in rows], np.int64), sizes) + within,
                     within + window <= np.repeat(sizes, sizes))


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` symbols that start at each place."""
    value = symbols.astype(np.uint64) + np.uint64(1)
    value *= MIX
    value ^= value >> np.uint64(29)
    hashed, size, factor = value, 1, int(MIX) | 1
    while size < gram:
        step = min(size, gram - size)
        hashed = hashed[:len(hashed) - step] * np.uint64(factor) + hashed[step:]
        size, factor = size + step, (factor * factor + 2) % 2 ** 64 | 1
    hashed = hashed * MIX
    hashed ^= hashed >> np.uint64(32)
    hashed *= MIX
    return hashed


def anchors(symbols: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of each window, each anchor once."""
    if len(symbols) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = gram_hashes(symbols, gram)
    at = np.arange(len(hashed), dtype=np.uint64)
    least = hashed >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | at & np.uint64(2 ** POSITION_BITS - 1)
    span, size = window - gram + 1, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:len(least) - step], least[step:])
        size += step
    low = (least & np.uint64(2 ** POSITION_BITS - 1)).astype(np.int64)
    # Places count on beyond the bits that the comparison has room for.
    first = np.arange(len(low))
    places = first + (low - first) % 2 ** POSITION_BITS
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    return hashed[places], places


def context(symbols: np.ndarray, places: np.ndarray, kind: Symbols) -> np.ndarray:
    """The symbols of all windows that hold the anchor at each place; beyond the text, any symbols."""
    beside = np.arange(kind.gram - kind.window, kind.window)
    return symbols[np.clip(places[:, None] + beside, 0, len(symbols) - 1)]


def first_contexts(docs: DataFrame, crowded: DataFrame, kind: Symbols) -> DataFrame:
    """``anchor`` and ``model``: its first place in the document ``first``, and the text around it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_anchors")), strict=True):
                symbols = kind.read(text)
                hashed, places = anchors(symbols, kind.window, kind.gram)
                found, first = np.unique(hashed.view(np.int64), return_index=True)
                is_wanted = np.isin(found, wanted)
                at = places[first[is_wanted]]
                if len(at):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found[is_wanted]), pa.array(at.astype(np.int32)), pa.array(np.full(len(at), doc)),
                        pa.array(np.full(len(at), len(symbols), np.int32)),
                        pa.array([row.tobytes() for row in context(symbols, at, kind)])],
                        ["anchor", "place", "doc_id", "size", "symbols"])

    # One number for each crowded anchor, so at most one for every CROWDED places, goes to all tasks.
    wanted = crowded.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("anchor").alias("_anchors"))
    return (docs.select(F.col("doc_id").cast("long"), "text").dropna().join(F.broadcast(wanted), "doc_id")
            .mapInArrow(read, "anchor long, place int, doc_id long, size int, symbols binary")
            .groupBy("anchor").agg(F.min(F.struct("place", "doc_id", "size", "symbols")).alias("model")))


def compare(doc: int, symbols: np.ndarray, found: list[dict], kind: Symbols, across: bool,
            ) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Stretches at crowded anchors that their first document has, and shard, start and end of the other windows.

    Equal windows have their anchor at the same offset, so all or none of them are in the first
    document's text there.  The others go a few neighbouring windows at a time, and the text
    that all windows of such a part share names its shard.
    """
    if any(p["until"] > p["place"] for p in found):
        every = anchors(symbols, kind.window, kind.gram)[1]
        runs = [every[slice(*np.searchsorted(every, [p["place"], p["until"] + 1]))] for p in found]
    else:
        runs = [[p["place"]] for p in found]
    all_places, all_models = np.concatenate(runs).astype(np.int64), np.repeat(np.arange(len(found)), list(map(len, runs)))
    models = [p["model"] for p in found]
    texts = np.frombuffer(b"".join(m["symbols"] for m in models), symbols.dtype).reshape(len(models), -1)
    model_at, model_doc, model_size = (np.array([m[c] for m in models]) for c in ("place", "doc_id", "size"))
    before, window, last = kind.window - kind.gram, kind.window, len(symbols) - kind.window
    step = max(1, window // 8)
    shards = gram_hashes(symbols, window - step + 1).view(np.int64)
    known, parts = [], []
    for block in range(0, len(all_places), COMPARED):
        places, which = all_places[block:block + COMPARED], all_models[block:block + COMPARED]
        same = context(symbols, places, kind) == texts[which]
        at = model_at[which]
        left = np.minimum(np.logical_and.accumulate(same[:, :before][:, ::-1], axis=1).sum(axis=1), np.minimum(places, at))
        right = np.minimum(np.logical_and.accumulate(same[:, before:], axis=1).sum(axis=1),
                           np.minimum(len(symbols) - places, model_size[which] - at))
        fits = left + right >= window
        earlier = fits & ((model_doc[which] < doc) | (not across and at < places))
        known += zip((places - left)[earlier].tolist(), (places + right)[earlier].tolist(), strict=True)
        # First and last start of the windows that the first document has, and of each part.
        from_, to = (places - left)[:, None], (places + right - window)[:, None]
        part = places[:, None] - np.arange(before, -1, -step)
        low, high = np.maximum(part, 0), np.minimum(np.minimum(part + step - 1, places[:, None]), last)
        low, high = (np.where(fits[:, None] & (from_ <= low) & (low <= to), to + 1, low),
                     np.where(fits[:, None] & (from_ <= high) & (high <= to), from_ - 1, high))
        left_over = low <= high
        parts += zip(shards[(part + step - 1)[left_over]].tolist(), low[left_over].tolist(),
                     (high[left_over] + window).tolist(), strict=True)
    return joined(known), parts


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in as few stretches as possible."""
    out = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def candidate_segments(docs: DataFrame, kind: Symbols, across: bool) -> DataFrame:
    """``shard``, ``doc_id``, ``start``, ``end`` and ``symbols`` of all text that may repeat.

    Text that is known to occur earlier has no ``symbols``.
    ``several`` says that a segment holds the anchor more than once, and so may repeat itself.
    ``across`` asks for repeats between documents only.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [anchors(kind.read(text or ""), kind.window, kind.gram) for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(places) for _, places in found])
            hashed, place = (np.concatenate(column) for column in zip(*found, strict=True))
            # Text with a short period has one anchor again and again, which makes one row.
            new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | np.append(True, hashed[1:] != hashed[:-1])[:len(rows)])
            yield pa.RecordBatch.from_arrays([
                pa.array(hashed[new].view(np.int64)), batch.column("doc_id").take(pa.array(rows[new])),
                pa.array(place[new].astype(np.int32)),
                pa.array(place[np.append(new[1:], len(rows)) - 1].astype(np.int32) if len(new) else place, pa.int32())],
                ["anchor", "doc_id", "place", "until"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = []
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_places")), strict=True):
                if not places:
                    continue
                symbols, last = kind.read(text), None
                parts = [(p["shard"], max(0, p["place"] - kind.window + kind.gram), min(len(symbols), p["until"] + kind.window),
                          p["until"] > p["place"]) for p in places if p["shard"] is not None]
                crowded = [p for p in places if p["shard"] is None]
                if crowded:
                    known, others = compare(doc, symbols, crowded, kind, across)
                    rows += [(doc, doc, start, end, None, False) for start, end in known]
                    parts += [(*part, False) for part in others]
                for shard, start, end, several in sorted(parts):
                    if last and last[0] == shard and start <= last[3]:
                        last[3], last[5] = max(last[3], end), True
                    else:
                        last = [shard, doc, start, end, symbols, several]
                        rows.append(last)
            if rows:
                shards, ids, starts, ends, texts, several = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shards, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                    pa.array([None if t is None else t[a:b].tobytes() for a, b, t in zip(starts, ends, texts, strict=True)], pa.binary()),
                    pa.array(several, pa.bool_())], ["shard", "doc_id", "start", "end", "symbols", "several"])

    found = docs.select("doc_id", "text").dropna().mapInArrow(find, "anchor long, doc_id long, place int, until int")
    # Counted before the shuffle and joined back.  Grouped by more than the anchor, so that the
    # join shuffles both sides and Spark can split a common anchor over several tasks.
    shared = (found.groupBy("anchor", F.col("anchor") > 0).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("final"),
        F.sum(F.when(F.col("until") > F.col("place"), 2).otherwise(1)).alias("places"))
        .where(F.col("first") < F.col("final") if across else F.col("places") > 1)
        .select("anchor", "first", F.when(F.col("places") > CROWDED, F.lit(None)).when(F.col("places") > COMMON, F.col("anchor"))
                .otherwise(F.xxhash64("first")).alias("shard"))
        # Used twice, and finding anchors takes longer than reading these few numbers again.
        .checkpoint())
    models = first_contexts(docs, shared.where(F.col("shard").isNull()), kind)
    places = found.join(shared.drop("first"), "anchor").join(models, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("shard", "place", "until", "model")).alias("_places"))
    # The same left join as the one that removes the spans: Spark shuffles the texts once for both.
    return docs.join(places, "doc_id", "left").mapInArrow(cut, "shard long, doc_id long, start int, end int, symbols binary, several boolean")


def repeated_spans(docs: DataFrame, kind: Symbols, index: Callable[[Shard, int], np.ndarray],
                   across: bool = False, shard_symbols: int = SHARD_SYMBOLS) -> DataFrame:
    """``doc_id`` and ``_spans``: the stretches covered by windows that occur earlier.

    ``index`` marks the places in a shard where such a window starts.  Spans are maximal
    within a shard; those of different shards may overlap.
    """
    dtype = kind.read("a").dtype

    def settle(rows: list) -> Iterator[pa.RecordBatch]:
        if rows:
            shard = Shard.of(rows, kind.window)
            at = np.flatnonzero(index(shard, kind.window))
            doc, place = shard.doc[at], shard.place[at]
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=0) > kind.window)
                                 | (np.diff(place, prepend=0) < 0) | (np.arange(len(at)) == 0))
            yield spans(doc[new], place[new], place[np.append(new[1:], len(at)) - 1] + kind.window if len(at) else place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last, seen, begun, alone = [], 0, None, {}, 0, False
        for batch in batches:
            again = []
            for shard, doc, start, end, data, several in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if data is None:
                    again.append((doc, start, end))
                    continue
                if shard != last:
                    if alone and len(rows) == begun + 1:
                        # Nothing in the shard differs from this segment, and it doesn't repeat itself.
                        size -= len(rows.pop()[2])
                    if size >= shard_symbols:
                        yield from settle(rows)
                        rows, size = [], 0
                    last, seen, begun, alone = shard, {}, len(rows), True
                alone = alone and not several
                symbols = np.frombuffer(data, dtype)
                # Of equal segments only the first needs the index: the others repeat it whole.
                first = seen.setdefault(data, (doc, start))
                if first[0] < doc or not across and first < (doc, start):
                    again.append((doc, start, end))
                else:
                    rows.append((doc, start, symbols))
                    size += len(symbols)
            if again:
                yield spans(*map(np.array, zip(*again, strict=True)))
        yield from settle(rows)

    return (candidate_segments(docs, kind, across).repartition("shard").sortWithinPartitions("shard", "doc_id", "start")
            .mapInArrow(run, "doc_id long, first int, last int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_spans")))


def spans(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
        ["doc_id", "first", "last"])


def removal(size: int, found: list[dict] | None) -> np.ndarray:
    """Which of ``size`` symbols lie in a span."""
    change = np.zeros(size + 1, np.int32)
    for span in found or ():
        change[span["first"]] += 1
        change[span["last"]] -= 1
    return np.cumsum(change[:-1]) > 0


def without_repeats(docs: DataFrame, found: DataFrame, strip: Callable[[str, list[dict] | None], tuple],
                    columns: str) -> DataFrame:
    """Every document with ``strip(text, spans)``, the values of ``columns``, in place of its text."""
    new = docs.sparkSession.createDataFrame([], columns).schema
    others = [field for field in docs.schema if field.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = [strip(text or "", s) for text, s in zip(
                batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in others), *map(pa.array, zip(*rows, strict=True))],
                [*(field.name for field in others), *new.names])

    return docs.join(found, "doc_id", "left").mapInArrow(run, StructType([*others, *new]))
