"""The stages of the corpus pipeline one after the other, on given and on odd documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from veritab.llm.common import table


def test_stages_take_effect(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, ids, kept = docs.columns, [r.doc_id for r in docs.select("doc_id").collect()], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good, single, masked, mixed = kept.values()
    assert set(single) < set(good) < set(ids) and sorted(masked) == sorted(single) and set(mixed) < set(masked)
    assert len(mixed) > len(set(mixed))
    assert docs.where("text rlike '[a-z]@[a-z]+[.][a-z]'").count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0
    encoded = corpus_pipeline.encode_pieces(spark, docs, sf001)
    assert encoded.where("size(pieces) > 0").count() == len(mixed)


def test_null_and_repeated_ids(spark, sf0001, workdir):
    docs = table(spark, sf0001, "documents")
    good = corpus_pipeline.keep_one_of_each(spark, corpus_pipeline.keep_good_texts(spark, docs, sf0001), sf0001)
    first, second, third, *_ = good.where("length(text) > 200").orderBy("doc_id").collect()
    # Made-up deliveries: one row twice, one text without an id twice, and two texts under one id.
    rows = [first, first, (None, *second[1:]), (None, *second[1:]), (first.doc_id, *third[1:])]
    others = good.where(~F.col("doc_id").isin(first.doc_id, second.doc_id, third.doc_id))
    odd = others.union(spark.createDataFrame(rows, docs.schema))
    single = corpus_pipeline.keep_one_of_each(spark, odd, sf0001).cache()
    assert single.count() == others.count() + 3
    masked = corpus_pipeline.mask_personal_data(spark, single, sf0001)
    assert masked.count() == single.count()
    repeated = spark.createDataFrame([(7 if i % 2 else None, f"text {i}", "en", "s", 6) for i in range(40)], docs.schema)
    mixed = corpus_pipeline.mix_by_source(spark, repeated, sf0001).groupBy("text").count().collect()
    assert sum(r["count"] for r in mixed) == 60 and all(r["count"] <= 2 for r in mixed)
    odd.write.parquet(os.path.join(workdir, "documents.parquet"))
    table(spark, sf0001, "labels").write.parquet(os.path.join(workdir, "labels.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() > 0


def test_further_columns_come_through(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    names = ["copies", "score", "_row", "possible", "copy"]
    wide = docs.select(*docs.columns, *(F.col("doc_id").alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        wide = stage(spark, wide, sf0001).cache()
        assert wide.columns == docs.columns + names and wide.count() > 0
        assert wide.where(" or ".join(f"{name} <> doc_id" for name in names)).count() == 0


def test_run_on_odd_documents(spark, sf0001, workdir):
    docs = table(spark, sf0001, "documents")
    labels = table(spark, sf0001, "labels")
    odd = spark.createDataFrame([(90_001, None, None, None, None), (90_002, "", "en", None, 0), (90_003, "x", None, "s", 1)], docs.schema)
    docs.union(odd).write.parquet(os.path.join(workdir, "documents.parquet"))
    labels.write.parquet(os.path.join(workdir, "labels.parquet"))
    assert 0 < corpus_pipeline.run(spark, workdir).count()


def test_no_documents(spark, sf0001, workdir):
    table(spark, sf0001, "documents").limit(0).write.parquet(os.path.join(workdir, "documents.parquet"))
    table(spark, sf0001, "labels").write.parquet(os.path.join(workdir, "labels.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
