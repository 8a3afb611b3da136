"""Counts of the rules against plain Python, and the verdict on real documents."""

import math
import re

from ledgerflow.llm.rules import judge, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test.
ODD = [None, "", " \n\t", "a", "a b c d e f", "a b c d e a b c d e", "a a a a a a a a a a a a", "x y\nx y\n\n \nx y ",
       "# * $ % & | < > #\x0bq", "é\xa0ü \U0001f600", "one two three four five six seven eight nine ten eleven", "w " * 20_000,
       "p q r s t u p q r s t v w x y z 1 2 3 4 5 6 p q r s t"]


def counts(text):
    text = text or ""
    words, seen, again = WORD.findall(text), {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again |= {i + k for i in places for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, ["en", None, "xx"][i % 3], 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, lang string, words int")
    rows = judge(docs).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: counts(t) for i, t in enumerate(ODD)}
    assert not any(r.kept and r.base_failed for r in rows)
    assert judge(docs.limit(0)).count() == 0


def test_text_without_common_words(spark):
    # Made up for the test, in a language of its own.
    common = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "we", "xa", "zo"]
    names = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def plain(i):
        return " ".join(f"{common[k % 12]} {' '.join(names[(7 * i + 3 * k + j) % 150] for j in range(3))}" for k in range(36))

    docs = spark.createDataFrame([*((i, plain(i), "qx") for i in range(9)), (9, " ".join(names[:100]), "qx"),
                                  (10, " ".join(names[:100]), None)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    assert {i: r.kept for i, r in rows.items()} == {i: i != 9 for i in range(11)}
    assert rows[9].word_distance > rows[0].word_distance and rows[10].word_distance is None


def test_language_with_few_documents(spark):
    # Made up for the test: 10 documents in a language of their own among 1,200 others.
    plain = " ".join(f"{w} {a}{w} {w}{a}" for a in "bdfgk" for w in ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "we", "xa", "zo"])
    other = " ".join(a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnr")
    docs = spark.createDataFrame([*((i, plain, "qx") for i in range(9)), (9, other, "qx"), *((i, "a b", "en") for i in range(10, 1210))],
                                 "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in judge(docs).where("doc_id < 10").collect()}
    assert {i: r.kept for i, r in rows.items()} == {i: i != 9 for i in range(10)}


def by_hand(a, b):
    """Jensen-Shannon distance from entropies."""
    def entropy(shares):
        return -sum(x * math.log2(x) for x in shares if x)

    return math.sqrt(max(0, entropy([(x + y) / 2 for x, y in zip(a, b, strict=True)]) - (entropy(a) + entropy(b)) / 2))


def test_distances_by_hand(spark):
    # Made up for the test: "wa" to "wl" are the commonest words, all others are rare.
    texts = [" ".join([f"w{k}" for k in "abcdefghijkl" for _ in range(3 + (i + ord(k)) % 3)] + [f"r{i}x{k}" for k in range(20 + i)]) for i in range(8)]
    docs = spark.createDataFrame([(i, text, "qx") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    shares = []
    for words in map(str.split, texts):
        common = [words.count(f"w{k}") for k in "abcdefghijkl"]
        shares.append([n / len(words) for n in (*common, len(words) - sum(common))])
    average = [sum(column) / len(texts) for column in zip(*shares, strict=True)]
    # The repetition rule fails none of these texts, so all count in the average.
    rows = {r.doc_id: r for r in judge(docs).collect()}
    failed = [i for i, r in rows.items() if r.base_failed]
    assert not failed
    assert all(abs(rows[i].word_distance - by_hand(shares[i], average)) < 1e-9 for i in rows)


def test_real_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = judged_documents(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").toPandas()
    got = rows[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]].itertuples(index=False, name=None)
    assert list(got) == [counts(t) for t in rows.text]
    good = rows[(rows.quality == 1) & ~rows.base_failed]
    assert good.kept.mean() > 0.99
    low = rows[(rows.quality == 0) & ~rows.base_failed & (rows.n_words >= 50)]
    assert low.kept.mean() < 0.2
