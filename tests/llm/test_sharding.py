"""Balance, gapless slots and kept links, on real documents and made-up odd rows."""

from zlib import crc32

import pytest

from ledgerflow.llm.sharding import document_shards, shard_documents


def check(rows, texts, shards=16):
    assert sorted((r.doc_id or 0, r["size"], r.text_crc32) for r in rows) == sorted(
        (doc or 0, len((t or "").encode()) + 1, crc32((t or "").encode())) for doc, t in texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(i, [])) for i in range(shards)]
    assert set(slots) <= {*range(shards)} and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_real_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = document_shards(spark, folder).collect()
    texts = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, texts)
    groups, shard = {}, {r.doc_id: r.shard for r in rows}
    for doc, text in texts:
        groups.setdefault(text, []).append(shard[doc])
    groups = [g for g in groups.values() if len(g) > 1]
    assert len(groups) > 20 and sum(len(set(g)) == 1 for g in groups) > 0.9 * len(groups)


@pytest.mark.parametrize("n", [0, 1, 17, 300])
def test_odd_rows(spark, n):
    texts = [(None if i % 9 == 8 else i % 250, [None, "", "same", "é", f"own {i}", "same"][i % 6]) for i in range(n)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, shard int")
    check(shard_documents(docs).collect(), texts)


def test_large_groups_take_as_few_shards_as_they_can(spark):
    # Of 1,600 documents a shard holds 100.
    sizes = {"a": 250, "b": 100, "c": 90, "d": 60, "e": 55, "f": 40, **{f"pair {i}": 2 for i in range(200)}}
    texts = [t for t, n in sizes.items() for _ in range(n)]
    texts = list(enumerate([*texts, *(f"own {i}" for i in range(1600 - len(texts)))]))
    rows = shard_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    check(rows, texts)
    found = {}
    for r in rows:
        found.setdefault(texts[r.doc_id][1], set()).add(r.shard)
    assert [len(found[t]) for t in "abcdef"] == [3, 1, 1, 1, 1, 1]
    assert sum(len(found[f"pair {i}"]) == 1 for i in range(200)) > 180
