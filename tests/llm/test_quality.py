"""Held-out accuracy of the quality model, and its results on odd rows."""

import os

from pyspark.sql import functions as F

from veritab.llm.quality import document_quality, learn_quality, with_quality


def test_held_out_accuracy(spark, sf001):
    scores = document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted == 1 for r in good) >= 0.98 * len(good)
    assert sum(r.predicted == 0 for r in bad) >= 0.8 * len(bad)
    assert scores.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()


def test_odd_rows_are_scored(spark, sf001):
    def read(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))

    model = learn_quality(read("documents"), read("labels"))
    rows = [(1, None, "old"), (1, "", None), (None, "a " * 200_000, "x"), (2, "\x00퟿ é", "x")]
    got = with_quality(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "score"]
    assert got.where(F.col("score").between(0, 1)).count() == 4
    assert got.where("text is null or text = ''").select("score").distinct().count() == 1


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert learn_quality(documents, labels) is None
    assert [r.score for r in with_quality(documents, None).collect()] == [1.0]
    assert with_quality(documents.limit(0), None).count() == 0
