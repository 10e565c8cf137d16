"""Turn raw documents into an encoded training mix, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``: the documents that its predecessor kept, and
the folder with the other tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm import personal_data, piece_transducer, quality, shingle_join, source_mix
from veritab.llm.common import shared_folder, stored, table, with_possible

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let the documents have further columns of any name: a stage sees them under names that it does not use itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = docs.toDF(*(name if name in COLUMNS else f"further_{i}" for i, name in enumerate(docs.columns)))
        return stage(spark, plain, sf_dir).toDF(*docs.columns)

    return run_stage


def with_row(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Number the rows in the column ``_row``, since ids may be null or repeated. They are written, so the numbers stay."""
    path = f"{shared_folder(spark)}/rows-{uuid.uuid4()}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


@keeping_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model).where(F.col("score") >= quality.ACCEPT).select(docs.columns)


@keeping_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-equal texts, and one row of it. Null ids come last."""
    rows = with_row(spark, docs)
    similar = shingle_join.similar_texts(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
    linked = stored(similar.select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = linked.groupBy("class_id").agg(first.alias("_row"))
    surplus = stored(linked.join(kept, "_row", "left_anti").select("_row"))
    # Only rows that may be surplus are shuffled.
    told = with_possible(rows, surplus, "_row")
    left = told.where("possible").join(surplus, "_row", "left_anti")
    return told.where("not possible").select(docs.columns).union(left.select(docs.columns))


@keeping_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the name of its kind in place of each piece of personal data."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeping_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its weighted number of words."""
    rows = with_row(spark, docs)
    copies = source_mix.mix_sources(rows, row="_row").where("copies > 0").select("_row", "copies")
    repeated = rows.join(copies, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; its ids come in the column ``pieces``."""
    return piece_transducer.with_pieces(docs, piece_transducer.compile_model()).drop("text", "n_chars")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("mixing sources", mix_by_source),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents``. Each result is written and read again, so a failure repeats one stage at most."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
