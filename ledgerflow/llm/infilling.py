"""Training texts for filling in the middle: cut each text in three and move the middle to the end.

A text is cut between two of its tokens, so words stay whole.  All texts of an Arrow batch are
moved at once: an array that holds, at the first byte of each part, by how much its shift differs
from that of the part before is summed up to give every byte its place in the output.
``restore`` finds the marks in an output and gathers the bytes back by the same kind of array.

The cuts depend on the document's id alone, so repeated runs agree and repeated rows give equal
outputs; a null id counts as an empty one.  Null and empty texts, texts that contain a mark and a
tenth of all others stay as they are (form ``plain``).  A very long text is a batch of its own.
Other columns are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import bounded, table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
# Of 100 texts so many stay plain, and of 100 others so many start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
FORMS = pa.array(["plain", "psm", "spm"])
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = range(3)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts, with the end of the last."""
    column = pc.fill_null(column, "").cast(pa.binary())
    _, places, data = column.buffers()
    starts = np.frombuffer(places, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks, and the rows that hold them."""
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]))
    at = at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    rows = np.searchsorted(starts, at, "right") - 1
    inside = at + MARK <= starts[rows + 1]
    return at[inside], rows[inside]


def displaced(parts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The target of each of ``size`` bytes, given the first byte of each part and its target.

    ``parts`` ascends; an empty part starts where the next one does.
    """
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, parts, np.diff(targets - parts, prepend=0))
    return np.arange(size) + np.cumsum(change[:size])


def token_cuts(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text (a run of the letters A to Z, or one other character), and the
    bytes where its middle and its suffix start."""
    letter = (data | 32) - np.uint8(97) < 26
    first = (data & 0xC0) != 0x80
    inner = letter[1:] & letter[:-1]
    inner[starts[(starts > 0) & (starts < len(data))] - 1] = False
    first[1:] &= ~inner
    tokens = np.append(np.flatnonzero(first), len(data))
    before = np.searchsorted(tokens[:-1], starts)
    n = np.diff(before)
    return n, tokens[before[:-1, None] + np.sort(draws % (n + 1)[:, None], axis=1)]


def move_middles(text: pa.Array, draws: np.ndarray) -> dict[str, pa.Array]:
    """The columns ``n, form, prefix_chars, middle_chars, output`` for texts and four draws each."""
    data, starts = text_bytes(text)
    n, cuts = token_cuts(data, starts, draws[:, :2])
    form = np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST, PREFIX_FIRST)
    form[(np.diff(starts) == 0) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)] = PLAIN
    form[marks(data, starts)[1]] = PLAIN
    plain, suffix_first = form == PLAIN, form == SUFFIX_FIRST
    # A plain text is all prefix and has no marks.
    cuts[plain] = starts[1:][plain, None]
    parts = np.column_stack([starts[:-1], cuts])
    prefix, middle, suffix = np.diff(np.column_stack([parts, starts[1:]]), axis=1).T
    out_starts = np.append(0, np.cumsum(np.diff(starts) + np.where(plain, 0, 3 * MARK)))
    begin = out_starts[:-1]
    at_prefix = begin + np.where(suffix_first, 2 * MARK + suffix, np.where(plain, 0, MARK))
    at_suffix = begin + np.where(suffix_first, MARK, 2 * MARK + prefix)
    at_middle = out_starts[1:] - middle
    targets = np.column_stack([at_prefix, at_middle, np.where(plain, out_starts[1:], at_suffix)])
    out = np.empty(out_starts[-1], np.uint8)
    out[displaced(parts.ravel(), targets.ravel(), len(data))] = data
    for mark, at in ((PREFIX, at_prefix), (SUFFIX, at_suffix), (MIDDLE, at_middle)):
        out[at[~plain, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    counted = np.diff(chars[np.column_stack([parts, starts[1:]])], axis=1)
    return {"n": pa.array(n, pa.int64()), "form": FORMS.take(pa.array(form)),
            "prefix_chars": pa.array(counted[:, 0], pa.int64(), mask=plain),
            "middle_chars": pa.array(counted[:, 1], pa.int64(), mask=plain), "output": texts(out, out_starts)}


def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The original texts, from outputs and forms alone."""
    data, starts = text_bytes(output)
    form = pc.index_in(form, FORMS).to_numpy()
    moved = form != PLAIN
    at, rows = marks(data, starts)
    first, second, third = at[moved[rows]].reshape(-1, 3).T + MARK
    end = starts[1:][moved]
    suffix_first = form[moved] == SUFFIX_FIRST
    # Where the three parts lie in the output; a plain text is all prefix.
    sources = np.column_stack([starts[:-1], starts[1:], starts[1:]])
    sources[moved] = np.column_stack([np.where(suffix_first, second, first), third, np.where(suffix_first, first, second)])
    sizes = np.column_stack([np.diff(starts), np.zeros((len(starts) - 1, 2), np.int64)])
    one, two = second - MARK - first, third - MARK - second
    sizes[moved] = np.column_stack([np.where(suffix_first, two, one), end - third, np.where(suffix_first, one, two)])
    parts = np.append(0, np.cumsum(sizes))
    return texts(data[displaced(parts[:-1], sources.ravel(), parts[-1])], parts[::3])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every document.

    ``n`` counts its tokens.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; the two lengths count characters and are null for a plain text.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            columns = move_middles(batch.column("text"), np.column_stack(batch.columns[2:]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.values()], ["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(outputs: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, to what ``fill_in_middle`` returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "output"):
            yield pa.RecordBatch.from_arrays([*batch.columns, restored(batch.column("output"), batch.column("form"))],
                                             [*batch.schema.names, "restored"])

    return outputs.mapInArrow(run, T.StructType([*outputs.schema.fields, T.StructField("restored", T.StringType())]))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut, moved and restored, with digests of both texts."""
    return restore(fill_in_middle(table(spark, tables_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
