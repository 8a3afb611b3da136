"""Moved middles against a plain version that works on one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerflow.llm.infilling import fill_in_middle, infilling_documents, restore

# Made up for the test: marks inside texts, halves of marks, characters of one to four bytes.
ODD = [None, "", " ", "a", "one two  three", "x<P>y", "<S", "P>", "<", "M>b<", "<X>", "né été\nß\tz 12", "\U0001f600ab\U0001f600",
       "word " * 50_000, "你好" * 7, "a", "a", "<<P", ">>", "A-b_C"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    rows = [(i + len(ODD) * k, text, "x") for k in range(20) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = {r.doc_id: r for r in restore(fill_in_middle(docs)).collect()}
    assert len(got) == len(rows) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text, _ in rows:
        row = got[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(doc_id, text)
        assert row.restored == (text or "")


def test_real_documents(spark, sf001):
    got = {r.doc_id: r for r in infilling_documents(spark, sf001).collect()}
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        row = got.pop(doc.doc_id)
        *facts, output = expected(doc.doc_id, doc.text)
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == facts
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
    assert not got


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "some text here")], "doc_id long, text string")
    assert restore(fill_in_middle(docs)).first().restored == "some text here"
    assert restore(fill_in_middle(docs.where(F.lit(False)))).count() == 0
