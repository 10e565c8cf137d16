"""Vectors that can be compared by cosine, and the rows that share one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(embedding: str = "embedding") -> Column:
    """True for a vector that is not null, not zero and wholly finite; never null."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    # exists() is null instead of false when an element is null.
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def keyed(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id``, ``embedding``, and a 128-bit ``vector_key`` of each comparable vector, else null."""
    key = F.struct(F.xxhash64(embedding).alias("low"), F.xxhash64(F.lit(1), embedding).alias("high"))
    return df.select(
        F.col(vec_id).alias("vec_id"),
        F.col(embedding).alias("embedding"),
        F.when(comparable(embedding) & F.col(vec_id).isNotNull(), key).alias("vector_key"),
    )


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row per different vector of ``keyed`` rows: its smallest id as ``first_id`` and its number of ``copies``."""
    return (
        rows.where("vector_key is not null")
        .groupBy("vector_key")
        .agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )


def sampled(rows: DataFrame, column: str, most: int) -> DataFrame:
    """The ``most`` rows with the lowest hash of ``column``, or all if there are fewer.

    Rows that cannot be among them are dropped where they lie, so that each partition
    sends only its part of about twice the sample.
    """
    count = rows.count()
    hashed = rows.withColumn("_h", F.xxhash64(column))
    if count > 2 * most:
        hashed = hashed.where(F.col("_h") < -(1 << 63) + (2 * most << 64) // count)
    return hashed.orderBy("_h").limit(most).drop("_h")


def bounded_sample(rows: DataFrame, column: str, most: int) -> np.ndarray:
    """At most ``most`` vectors, the same ones in every run, as unit rows."""
    picked = sampled(rows.select("embedding", column), column, most).select("embedding").collect()
    width = max((len(row.embedding) for row in picked), default=0)
    return unit_rows([row.embedding for row in picked], width)


def unit_rows(vectors: list, width: int) -> np.ndarray:
    """Rows of length one; a vector shorter than ``width`` continues with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector[:width]
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)  # squares of huge or tiny values stay finite
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit rows of a list column; rows of unequal length are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes == sizes[0]).all():
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(sizes), -1)
        flat = flat / np.abs(flat).max(1, keepdims=True)
        return flat / np.linalg.norm(flat, axis=1, keepdims=True)
    return unit_rows(column.to_pylist(), int(sizes.max(initial=0)))
