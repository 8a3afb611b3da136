"""Held-out accuracy of both classifiers, exactness of the index, and made-up odd rows."""

import numpy as np
import pytest

from ledgerflow.llm import quality, toxicity

ODD = [(1, None), (2, ""), (3, " \n "), (4, "a"), (5, "x " * 60_000), (6, "\x00é\U0001f600"), (6, "a")]


@pytest.mark.parametrize(("query", "label", "recall"), [
    (quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.75)])
def test_held_out_accuracy(spark, data_root, query, label, recall):
    folder = f"{data_root}/sf0.01"
    rows = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    rows = rows[rows.held_out]
    assert len(rows) > 100 and rows.score.between(0, 1).all()
    assert (rows.predicted == rows[label]).mean() >= 0.95
    assert (rows.predicted[rows[label] == 1]).mean() >= recall


@pytest.mark.parametrize("model", [quality, toxicity])
def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, score string")
    for labels in ([], [(1, 1, 1), (2, 0, 0), (5, 0, 1), (5, 0, 0), (None, 1, 1), (6, None, None)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        rows = model.score_documents(docs, model.train(docs, table)).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5, 6, 6]
        assert all(0 <= r.score <= 1 for r in rows)
        assert model.score_documents(docs.limit(0), model.train(docs, table)).count() == 0


def test_flat_trees_follow_the_cuts():
    random = np.random.default_rng(1)
    x = random.random((3000, quality.STATISTICS))
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.3)).astype(float)
    scores = quality.fit(x[:2000], y[:2000]).score(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95


def test_index_finds_the_nearest_examples():
    random = np.random.default_rng(2)
    names = [f"w{i}" for i in range(30)]
    vectors = toxicity.Vectors({name: 1 + i / 10 for i, name in enumerate(names)})
    texts = [" ".join(random.choice([*names, *"abcdefgh"], random.integers(1, 12))) for _ in range(900)]
    rows = [(i, i % 2, *map(np.ndarray.tolist, vectors(text))) for i, text in enumerate(texts)]
    index = toxicity.NearestExamples(vectors, rows)
    dense = np.zeros((len(set((tuple(t), tuple(np.round(w, 6))) for *_, t, w in rows)), 40))
    for term, (ids, weights, _) in index.postings.items():
        dense[ids, term] = weights
    for text in texts[:100]:
        terms, values = vectors(text)
        near = dense[:, terms] @ values
        least = np.sort(near)[-toxicity.NEAREST]
        ids, found = index.nearest(terms, values)
        assert set(np.flatnonzero(near > least + 1e-6)) <= set(ids) <= set(np.flatnonzero(near >= least - 1e-6))
        assert np.allclose(found, near[ids])
        # The evidence for an example's own text is that example, or an earlier one with the same vector.
        evidence = index.score(text)[1]
        assert len(evidence) == toxicity.EVIDENCE and np.allclose(rows[evidence[0]][3], values)
