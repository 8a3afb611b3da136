"""Repeated bytes and words against a direct comparison of all windows, on made-up rows."""

import random

import numpy as np
import pytest

from ledgerflow.llm import fm_index, repeats, suffix_array


def made_up_documents(size, unit):
    """Invented texts with copies, shared passages, periods, and empty or null ones."""
    chance = random.Random(size)
    word = lambda: "".join(chance.choices("abcé", k=chance.randint(1, 4)))
    passage = [unit.join(word() for _ in range(40)) for _ in range(4)]
    docs = [None, "", " ", "a", "ab" * 90, "ab" * 90 + "c", "a " * 200]
    while len(docs) < size:
        part = [unit.join(word() for _ in range(chance.randint(0, 60))), chance.choice(passage),
                unit.join(word() for _ in range(chance.randint(0, 30)))]
        docs.append(chance.choice([unit.join(part), part[0], chance.choice(docs)]))
    return [(i * 3, text) for i, text in enumerate(docs)]


def expected_bytes(docs, window):
    seen, out = set(), {}
    for doc, text in docs:
        data = (text or "").encode()
        hit = [False] * len(data)
        for i in range(len(data) - window + 1):
            part = data[i:i + window]
            if part in seen:
                hit[i:i + window] = [True] * window
            seen.add(part)
        out[doc] = (len(data), sum(hit), sum(h and not p for h, p in zip(hit, [False, *hit], strict=False)),
                    bytes(b for b, h in zip(data, hit, strict=True) if not h))
    return out


@pytest.mark.parametrize(("window", "common"), [(100, 200), (30, 3), (7, 200)])
def test_repeated_bytes(spark, monkeypatch, window, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    docs = made_up_documents(60, " ")
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, place int")
    rows = suffix_array.remove_repeated_bytes(table, window).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == expected_bytes(docs, window)
    assert len(rows) == len(docs)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "xyz " * 9 + "a" * 90), (1, "xyz " * 9 + "a" * 90), (None, "b" * 200), (None, None)],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in suffix_array.remove_repeated_bytes(table).collect()) == [
        (0, 0), (0, 0), (1, 0), (1, 0)]
    assert suffix_array.remove_repeated_bytes(table.limit(0)).count() == 0


def expected_words(docs, window):
    first, out = {}, {}
    for doc, text in docs:
        words = (text or "").encode().split()
        hit = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), doc) < doc:
                hit[i:i + window] = [True] * window
        out[doc] = (len(words), sum(hit), b" ".join(w for w, h in zip(words, hit, strict=True) if not h).decode())
    return out


@pytest.mark.parametrize(("window", "common"), [(50, 200), (10, 3), (7, 200)])
def test_repeated_words(spark, monkeypatch, window, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    docs = made_up_documents(80, " \n")
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, spans int")
    rows = fm_index.remove_repeated_passages(table, window).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected_words(docs, window)
    assert len(rows) == len(docs)


@pytest.mark.parametrize("window", [100, 30, 7])
def test_crowded_anchors_lose_no_repeat(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "CROWDED", 3)
    docs = made_up_documents(70, " ")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = suffix_array.remove_repeated_bytes(table, window).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == expected_bytes(docs, window)
    rows = fm_index.remove_repeated_passages(table, window).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected_words(docs, window)


def test_copies_give_one_span_each(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 3)
    # Made-up texts: copies of one, then copies with one letter changed.
    text = "".join(random.Random(8).choices("abcdefgh ", k=2000))
    near = [text[:at] + "X" + text[at + 1:] for at in range(150, 1900, 70)]
    docs = list(enumerate([text] * 30 + near))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: len(r["_spans"]) for r in suffix_array.find_repeats(table, 100).collect()}
    assert found == {doc: 1 if doc < 30 else 2 for doc, _ in docs[1:]}
    rows = suffix_array.remove_repeated_bytes(table).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == expected_bytes(docs, 100)


def test_long_periods_are_compared_in_blocks(monkeypatch):
    kind = repeats.Symbols(suffix_array.read_bytes, 30, 8)
    symbols = kind.read("ab" * 200 + "c" + "ab" * 100)
    hashed, places = repeats.anchors(symbols, kind.window, kind.gram)
    at = places[hashed == hashed[0]]
    model = {"place": int(at[0]), "doc_id": 1, "size": len(symbols), "symbols": repeats.context(symbols, at[:1], kind)[0].tobytes()}
    found = [{"place": int(at[0]), "until": int(at[-1]), "model": model}]
    whole = repeats.compare(2, symbols, found, kind, False)
    monkeypatch.setattr(repeats, "COMPARED", 7)
    assert repeats.compare(2, symbols, found, kind, False) == whole


def test_phrase_in_many_contexts_is_not_one_shard(spark):
    # Made-up texts that share one phrase, too short to be a repeat.
    chance = random.Random(5)
    noise = lambda: "".join(chance.choices("abcdefgh ", k=150))
    docs = [(i, noise() + "one phrase of eighty letters that stands in each of these made-up texts, no more." + noise()) for i in range(5000)]
    found = repeats.candidate_segments(spark.createDataFrame(docs, "doc_id long, text string"),
                                       repeats.Symbols(suffix_array.read_bytes, 100, 24), False)
    assert max((r["count"] for r in found.groupBy("shard").count().collect()), default=0) <= 2000


def test_both_on_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = sorted(map(tuple, docs.select("doc_id", "text").collect()))
    assert {r[0]: tuple(r)[1:] for r in fm_index.remove_repeated_passages(docs).collect()} == expected_words(rows, 50)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_array.remove_repeated_bytes(docs).collect()
            } == expected_bytes(rows, 100)


def test_passage_across_two_documents_is_in_neither():
    rows = [(doc, 0, np.arange(*ends, dtype=np.uint32)) for doc, ends in enumerate([(1, 21), (21, 41), (16, 26), (3, 13)])]
    marked = fm_index.repeats(repeats.Shard.of(rows, 10), 10)
    assert np.flatnonzero(marked).tolist() == [50]


def test_index_finds_all_places():
    text = np.append(np.random.default_rng(3).integers(1, 9, 2999), 0)
    index = fm_index.FmIndex(text, 3)
    for at in range(0, 2990, 7):
        low, high = (x[0] for x in index.intervals(text[None, at:at + 3]))
        assert sorted(index.rows[low:high]) == [i for i in range(2998) if (text[i:i + 3] == text[at:at + 3]).all()]


def test_words_with_equal_short_checksums_differ(spark):
    # CRC-32 can't tell these two made-up words apart.
    words = [f"w{i}" for i in range(49)]
    docs = [(1, " ".join([*words, "gnyijstj"])), (2, " ".join([*words, "etislvlf"])), (3, " ".join([*words, "gnyijstj"]))]
    got = fm_index.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), 50).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 0), (3, 50)]
