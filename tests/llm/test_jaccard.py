"""Classes of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from ledgerflow.llm import jaccard


def by_all_pairs(docs, size, similarity):
    sets = {}
    for doc, text in docs:
        words = [w.lower() if w.isascii() else w for w in (text or "").encode().decode().split()]
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {doc: doc for doc in sets}

    def root(doc):
        while component[doc] != doc:
            doc = component[doc]
        return doc

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= similarity * (len(sets[a]) + len(sets[b]) - both):
                x, y = root(a), root(b)
                component[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def made_up_documents(n):
    """Invented texts with copies, chains of small edits, a common passage, and odd ones."""
    chance = random.Random(5)
    passage = " ".join(chance.choices("pqrst", k=20))
    docs = [None, "", " ", "One", "one", "a b", "A b", "a b c", "a b c d"]
    while len(docs) < n:
        if chance.random() < 0.6:
            words = chance.choice(docs[9:] or ["x y z"]).split()
            for _ in range(chance.randint(0, 3)):
                words[chance.randrange(len(words))] = chance.choice("abcdefgh")
        else:
            words = [passage, *chance.choices("abcdefghijklmnop", k=chance.choice([3, 30, 90, 200]))]
        docs.append(" ".join(words))
    return list(enumerate(docs, 10))


@pytest.mark.parametrize(("size", "similarity", "group"), [(3, 90, 500), (3, 90, 5), (5, 80, 500)])
def test_made_up_rows(spark, monkeypatch, size, similarity, group):
    monkeypatch.setattr(jaccard, "GROUP", group)
    docs = made_up_documents(250)
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, first int")
    rows = jaccard.similar_documents(table, size, similarity).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_all_pairs(docs, size, similarity)


def test_partners_with_empty_parts_have_enough_parts_alike():
    one = np.arange(1, 11, dtype=np.uint64)
    other = np.append(one, np.uint64(1 << 63))
    bounds = jaccard.size_classes(90, 100)
    found = [jaccard.part_keys(tokens, bounds, 90) for tokens in (one, other)]
    alike = set(found[0][0].tolist()) & set(found[1][0].tolist())
    for keys, marks in found:
        shared = [mark for key, mark in zip(keys.tolist(), marks.tolist(), strict=True) if key in alike]
        assert shared and len(shared) >= min(shared) & ((1 << 40) - 1)


def test_real_documents(spark, sf001):
    rows = jaccard.document_classes(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_all_pairs(map(tuple, docs), 3, 90)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "x"), (None, None)],
                                  "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in jaccard.similar_documents(table).collect()))) == [
        "2", "2", "2", "None", "None"]
    assert jaccard.similar_documents(table.limit(0)).count() == 0


def test_words_with_equal_short_checksums_differ(spark):
    # CRC-32 can't tell the two made-up words apart, nor some of very many numbers.
    docs = [(1, "p gnyijstj q"), (2, "p etislvlf q"), (3, " ".join(f"id{i}" for i in range(200_000)))]
    got = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1), (2, 1, 2), (3, 199_998, 3)]


def test_texts_without_partners_are_left_out_before_the_shuffle(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "'a' AS text")
    ids = docs.where("doc_id % 100 = 0").select("doc_id")
    found = jaccard.marked(docs, ids)
    assert found.columns == docs.columns
    assert found.join(ids, "doc_id").count() == 400
    assert found.count() < 500
    assert jaccard.marked(docs, ids.limit(0)).count() == 0
