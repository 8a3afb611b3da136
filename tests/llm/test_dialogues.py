"""Repairs against a search over all edits of short conversations."""

import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.dialogues import AT_END, audits, before, cheapest, repair_digests, repaired

ROLES = {"u": "user", "a": "assistant"}


def plain_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """Cheapest repair by best-first search: cost, audit and the repaired turns."""
    faults = plain_faults(rows)
    queue = [(0, "", 0, ())]
    done = set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        roles = "".join(role[:1] for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        # Of conversations with the same last role and rest, the first one found is the best.
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for initial, role in ROLES.items():
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            (role, text), extra = rows[at], 3 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                for new in ROLES.values():
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, (*out, (new, text))))


# Made-up turns: all roles, one unknown role, blank, broken-off and repeated texts.
TURNS = [(role, text) for role in ("user", "assistant", "system", "tool") for text in ("Yes.", "Well", " \n", "No! ")]


def test_random_conversations(spark):
    pick = random.Random(5)
    cases = {i: [pick.choice(TURNS) for _ in range(pick.randrange(1, 8))] for i in range(300)}
    rows = [(i, 2 * t, role, text, "x") for i, turns in cases.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(5)
    found = {r.conv_id: r for r in audits(frame).collect()}
    texts = {}
    for r in sorted(repaired(frame).collect()):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(found) == len(cases)
    for i, turns in cases.items():
        cost, audit, out = plain_repair(turns)
        faults = plain_faults(turns)
        pairs = ["".join(role[0] for role, _ in pair) for pair in itertools.pairwise(turns)]
        row = found[i]
        assert (row.cost, row.audit) == (cost, audit) and texts.get(i, []) == out
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs) and row.gaps == len(turns) - 1


@pytest.mark.parametrize("symbol", ["u", "A", "s", "X", "-"])
def test_long_runs(symbol):
    after = AT_END
    for _ in range(5000):
        after = before(symbol, 1, after)
    assert (before(symbol, 5000, AT_END) == after).all()
    # One long run gives the same edits as the same turns in many runs.
    assert cheapest(symbol, [5000]) == cheapest(symbol * 5000, [1] * 5000)


def test_odd_rows(spark):
    rows = [(1, None, None, "A."), (1, 4, "user", None), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 9, "", "B."),
            (None, None, "user", "word " * 100_000 + "."), (2, None, None, None), (3, 1, "user", "Q?"), (3, 2, "assistant", "A.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_digests(frame).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (4, 1, 1, 0, 4)
    assert (got[None].audit, got[None].cost) == ("KI", 3)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "D", 4)
    assert (got[3].audit, got[3].cost, got[3].illegal) == ("KK", 0, 0)
    assert repair_digests(frame.where(F.lit(False))).count() == 0
