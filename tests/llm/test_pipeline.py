"""The stages one after another, on a small table and on made-up odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == COLUMNS
        sizes.append(docs.count())
    assert 200 > sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 100
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == sizes[-1] and encoded.where("size(ids) > 0").count() > 100


def test_odd_rows_and_empty_tables(spark, sf001):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a b c", "en", "s", 5), (None, None, None, None, None),
            (3, "one two three " * 9000, "en", "s", 9), (3, "one two three " * 9000, "en", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() <= len(rows)
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_extra_columns_of_any_name_come_through(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names = ["spans", "contaminated", "text_key", "key", "_spans", "_places", "items", "n_words", "label", "score", "same",
             "component_id", "a.b", "column 1"]
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == COLUMNS + names and docs.count() > 100
        wrong = [F.col(f"`{name}`") != F.concat(F.lit(f"{name} "), "doc_id") for name in names]
        assert docs.where(F.greatest(*wrong)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count()
