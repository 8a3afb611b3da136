"""Benchmark matches against a direct search for every window, on real and made-up rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import benchmark_matches, contamination, covered, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items, window=13):
    windows = {}
    for name, text in items:
        found = split(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[i:i + window]), set()).add(str(name))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        found, hit, names = split(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if held := windows.get(tuple(found[i:i + size])):
                    hit |= {*range(i, i + size)}
                    names |= held
        out[doc] = (len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(found))
    return out


# Made up for the test: short items, an item within another, repeats, nothing but signs.
ITEMS = [(1, "a b c d e f g h i j k l m n o"), (2, "C, d! E"), (3, "b c d e f g h i j k l m n"), (4, "..."),
         (5, None), (6, "x"), (7, "a a a"), (8, "a b a b a b a b a b a b a b a b"), (6, "x"), (9, "É é 1")]
DOCS = [(0, None), (1, ""), (2, "A B C D E F G H I J K L M N"), (3, "c d e"), (4, "x x y"), (5, "a a a a b"),
        (6, "b a " * 20), (7, "q " * 500 + "x"), (8, "z a b c d e f g h i j k l q"), (9, "É é 1 é"), (10, "c d e"),
        (11, "a b c d e f g h i j k l m b c d e f g h i j k l m n")]


@pytest.mark.parametrize("window", [13, 4])
def test_made_up_rows(spark, window):
    docs = spark.createDataFrame([(*r, 1) for r in DOCS], "doc_id long, text string, spans int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (1 << 20, 40):
        rows = benchmark_matches(docs, items, window, size).select(
            "doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "items").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, len(set(r["items"]))) for r in rows} == {
            k: v[:3] for k, v in by_search(DOCS, ITEMS, window).items()}


def test_real_documents(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    got = {r[0]: tuple(r)[1:] for r in contamination(docs, items).collect()}
    expected = by_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert got == expected
    assert any(v[4] for v in got.values())


def test_item_in_a_long_document_is_cut_out(spark):
    # Made up for the test.
    item, rest = "Which of é, B or c is it then, and why not all of them?", "own words, " * 200
    docs = spark.createDataFrame([(1, f"{rest}<{item}> {rest}x", 1), (2, item, 1), (3, rest, 1), (3, f"{rest}: {item.upper().replace('É', 'é')}", 1),
                                  (4, None, 1), (None, "", 1)], "doc_id long, text string, spans_of int")
    items = spark.createDataFrame([(1, item), (2, "x")], "item_id long, text string")
    got = decontaminate(docs, items)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in got.collect())) == [
        (0, ""), (1, f"{rest}<?> {rest}x"), (3, rest), (3, f"{rest}: ?"), (4, "")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:4] for r in contamination(docs, none).collect()] == [(2, 0, 0)]
    assert contamination(docs.limit(0), none).count() == 0
