"""Repair the structure of conversations at the least cost, with an audit of every edit.

A conversation should be an optional system turn, then user and assistant turns in pairs, or empty.
Blank turns and repeats of an earlier turn must go; other turns may be kept, given another role or
deleted, and empty turns may be inserted.  A kept turn that breaks off in mid-sentence has a price.

What a turn may become depends on its symbol only: its role's initial and its fault.  Equal
consecutive symbols are one run, and the least costs of going from one role to another over a run
of any length come from binary powers of the costs over one turn (shortest-path products), which
every worker keeps.  Costs are carried from the end of a conversation to its start in this way;
then the edits are chosen from the start, the letter that sorts first among equally cheap ones.

Two passes keep memory small.  The first sees digests in place of texts, copies of a turn being
counted before they are shuffled, and holds nine bytes for each run of a conversation.  The second
streams the texts behind their audit and holds none.  The digest of a conversation's text is made
in one task, since it reads the text from start to end.

Null roles and texts count as one space.  Rows without a turn number come first, rows with equal
numbers by role and by the digest of their text.  Rows without a conversation id are one
conversation.  A very long text is a row like any other.  Other columns are left out.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, CHANGE_ROLE, BROKEN_OFF = 4, 3, 3, 3
# What a repaired conversation holds so far, by its last role; only the first and the last may end it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The role that an inserted or changed turn takes after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
KEEP = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
# Costs of completing a conversation that ends there.
AT_END = np.array([0, 2 * INSERT, INSERT, 0], float)
GONE = "-"
LEGAL = {"su", "ua", "au"}
BLOCK = 4096
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def edits(symbol: str, role: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn, as letter, cost and resulting role.  Upper-case symbols break off."""
    yield "D", DELETE, role
    if symbol != GONE:
        price = BROKEN_OFF * symbol.isupper()
        if (symbol.lower(), role) in KEEP:
            yield "K", price, KEEP[symbol.lower(), role]
        yield "R", price + CHANGE_ROLE, NEXT[role]


@cache
def power(symbol: str, exponent: int) -> np.ndarray:
    """Least costs from role to role over ``2 ** exponent`` turns, with what is inserted before each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return (half[:, :, None] + half).min(axis=1)
    costs = np.full((4, 4), np.inf)
    for role in range(4):
        at = role
        for inserted in range(3):
            for _, cost, result in edits(symbol, at):
                costs[role, result] = min(costs[role, result], cost + INSERT * inserted)
            at = NEXT[at]
    return costs


def before(symbol: str, count: int, after: np.ndarray) -> np.ndarray:
    """Costs of the rest from each role before a run, given those after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = (power(symbol, exponent) + after).min(axis=1)
    return after


def unrolled(symbol: str, count: int, role: int, after: np.ndarray) -> tuple[str, int]:
    """The edits of a run that starts after ``role``, and the role that it ends with."""
    letters = []
    while count:
        size = min(count, BLOCK)
        costs = [before(symbol, count - size, after)]
        for _ in range(size):
            costs.append(before(symbol, 1, costs[-1]))
        while len(costs) > 1:
            now, rest = costs[-1], costs[-2]
            options = [(letter, result) for letter, cost, result in edits(symbol, role) if cost + rest[result] == now[role]]
            if INSERT + now[NEXT[role]] == now[role]:
                options.append(("I", NEXT[role]))
            letter, role = min(options)
            letters.append(letter)
            if letter != "I":
                costs.pop()
        count -= size
    return "".join(letters), role


def cheapest(symbols: str, counts: Iterable[int]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as runs of symbols."""
    costs = [AT_END]
    runs = list(zip(symbols, counts))
    for symbol, count in reversed(runs):
        costs.append(before(symbol, count, costs[-1]))
    total, role, audit = int(costs[-1][NOTHING]), NOTHING, []
    for symbol, count in runs:
        costs.pop()
        letters, role = unrolled(symbol, count, role, costs[-1])
        audit.append(letters)
    return total, "".join(audit) + "I" * int(AT_END[role] // INSERT)


known = lru_cache(maxsize=1 << 16)(cheapest)


def summary(rows: Iterable[tuple]) -> tuple:
    """Faults, cost and audit of one conversation from its ``turn, initial, symbol, copies, seen``."""
    symbols, counts = bytearray(), array("q")
    blank = duplicate = truncated = illegal = turns = 0
    first = last = previous = None

    def add(symbol: str, count: int) -> None:
        if symbols and symbols[-1] == ord(symbol):
            counts[-1] += count
        elif count:
            symbols.append(ord(symbol))
            counts.append(count)

    for turn, initial, symbol, copies, seen in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        illegal += copies - 1 + (previous is not None and previous + initial not in LEGAL)
        previous = initial
        if symbol == GONE:
            blank += copies
            add(GONE, copies)
            continue
        duplicate += copies - 1 + seen
        truncated += not seen and symbol.isupper()
        add(GONE if seen else symbol, 1)
        add(GONE, copies - 1)
    gaps = last - first + 1 - turns if turns else 0
    repair = known if len(symbols) <= 64 else cheapest
    return (gaps, blank, duplicate, truncated, illegal, *repair(symbols.decode(), tuple(counts)))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def packed(rows: Iterable[tuple], schema: pa.Schema, column: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows, closed when the texts in ``column`` reach about a million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[column])
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def with_digest(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.sha2(text, 256).alias("digest"))


def audits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cost and edits of its cheapest repair.

    The letters of ``audit`` stand for turns kept (K), deleted (D), given another role (R) and
    inserted (I), in order.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(end == "", GONE).when(end.isin(".", "!", "?"), symbol).otherwise(F.upper(symbol))
    counted = (with_digest(turns).select("conv_id", "turn", "role", "digest", initial.alias("initial"), symbol.alias("symbol"))
               .groupBy("conv_id", "turn", "role", "digest", "initial", "symbol").agg(F.count("*").alias("copies")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *summary(row[1:] for row in rows)) for conv_id, rows in groupby(rows_of(batches), lambda row: row[0]))
        return packed(found, schema, -1)

    return (counted.withColumn("seen", seen).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
            .select("conv_id", "turn", "initial", "symbol", "copies", "seen").mapInArrow(run, SUMMARY))


def applied(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of the repaired conversation."""
    now = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "K":
            now = KEEP[role[0], now]
        elif letter != "D":
            now = NEXT[now]
            role = ROLES[now]
        if letter != "D":
            yield role, text


def behind_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row with what ``audits`` found."""
    return (with_digest(turns).unionByName(found, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "role", "text", *COUNTS, "audit"))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[str, str]]]]:
    """What was found in each conversation, and its repaired turns."""
    for _, rows in groupby(rows_of(bounded(batches)), lambda row: row[0]):
        conv_id, _, _, *found = next(rows)
        yield (conv_id, *found), applied(found[-1], (row[1:3] for row in rows))


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (from 0, without gaps), ``role, text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(((found[0], turn, role, text) for found, kept in conversations(batches)
                       for turn, (role, text) in enumerate(kept)), schema, -1)

    return behind_audits(turns, audits(turns)).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """What ``audits`` finds, with the SHA-256 of the repaired ``role:text`` lines of each conversation."""
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def digest(kept: Iterator[tuple[str, str]]) -> str:
        state = hashlib.sha256()
        for place, (role, text) in enumerate(kept):
            state.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        return state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(((*found, digest(kept)) for found, kept in conversations(batches)), schema, -2)

    return behind_audits(turns, audits(turns)).mapInArrow(run, SUMMARY + ", repaired_sha256 string")
