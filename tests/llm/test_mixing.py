"""Targets against repeated sharing, and the cut of each source against a plain version."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.mixing import mix, mixed_documents, source_targets


def shared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Shares by weight; what is over a source's limit is shared again among the others."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[n] for n in open_)
        over = {n for n in open_ if weight[n] * unit > most * sizes[n]}
        if not over:
            return full | {n: weight[n] * unit for n in open_}
        for name in over:
            full[name] = most * sizes[name]
            left -= full[name]
        open_ -= over
    return full


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 1000}, {"a": 0, "b": 50, None: 7}, {"a": 10},
    {"a": 3, "b": 900, "c": 2, "d": 40, "e": 1, "f": 77, None: 5}, {"a": 0, "b": 0}, {"Z": 4, "é": 1, "a": 90, "": 6},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(name, size) for name, size in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared(sizes))


def check(docs, rows):
    """Laws of a mix: sizes and targets are right, and each source is cut at its budget."""
    sizes, taken, target = {}, {}, {}
    assert len(docs) == len(rows)
    for doc in docs:
        row = rows[doc.doc_id]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")) and 0 <= row.taken <= 3 * row.size
        sizes[doc.source] = sizes.get(doc.source, 0) + row.size
        taken.setdefault(doc.source, []).append(row)
        target[doc.source] = row.target
    assert target == pytest.approx(shared(sizes))
    for source, members in taken.items():
        assert {m.source_size for m in members} == {sizes[source]}
        assert sum(m.taken for m in members) == pytest.approx(target[source], abs=0.51)
        # All documents are taken equally often, or once more; one at most is cut.
        ratios = {m.taken // m.size for m in members if m.size and m.taken % m.size == 0}
        assert len(ratios) <= 2 and sum(m.taken % m.size > 0 for m in members if m.size) <= 1


def test_real_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet").collect(),
          {r.doc_id: r for r in mixed_documents(spark, sf001).collect()})


def test_odd_rows_in_any_partitions(spark):
    # Made up for the test: one source with most rows, one without words, none at all, long and repeated texts.
    rows = [(i, "w " * (i % 7), "hot", "x") for i in range(3000)] + [
        (5000, None, "empty", "x"), (5001, "", "empty", "x"), (5002, " \t", None, "x"), (5003, "a b c", None, "x"),
        (5004, "word " * 30_000, "long", "x"), (5005, "same text", "twice", "x"), (5006, "same text", "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = {r.doc_id: r for r in mix(docs, slices=5).collect()}
    check(docs.collect(), got)
    assert {r.doc_id: r for r in mix(docs.repartition(7), slices=2).collect()} == got
    assert mix(docs.where(F.lit(False))).count() == 0


def test_rows_with_one_id(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "a", "s")], "doc_id long, text string, source string")
    assert sorted((r.size, r.taken) for r in mix(docs).collect()) == [(1, 1), (2, 2), (2, 2)]
