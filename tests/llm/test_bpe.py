"""The encoder against the tokenizers library, on real tables and on made-up odd texts."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer as Library

from ledgerflow.llm.bpe import VOCABULARY, encode_documents, token_digests

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)

# Made up for the test: special tokens inside text, odd white space, combining marks, long runs.
ODD = [None, "", " ", "a", "Hello, world's END", "x<|endoftext|>Y z<|startoftext|>", "<|endoftext",
       "ΑΣ ΑΣΑ", "e\u0301te\u0301 \u0130 \u1e9e", "a\x1cb\x1fc\xa0d\u3000e\x85f\u2009g",
       "你好\U0001f600\U0001f600 12345 ½ Ⅷ", "a" * 700, "ab" * 300 + "!" * 99, "\x00\x01\ufffd", "a", "a"]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, PATH).collect()}
    assert got == {i: expected(library, t) for i, t in enumerate(ODD)}


def test_real_documents(spark, library, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(docs, PATH).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in docs.collect():
        ids, decoded = expected(library, row.text)
        assert got.pop(row.doc_id) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
    assert not got


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
