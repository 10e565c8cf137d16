"""Near-duplicate vectors: binary codes by iterative quantisation, multi-index lookup, exact rerank.

A rotation of the principal axes is learned so that the signs of the rotated
coordinates lose as little as possible of a vector. The signs are cut into
substrings, one hash table each, and vectors that share a substring are compared
by their original values. The number and length of the substrings follow from the
number of vectors and the threshold, so that a pair exactly at the threshold is
found with the wanted probability and closer pairs almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import components, groups_of, in_blocks, join_labels, over_groups, stored, table
from veritab.llm.vectors import bounded_sample, distinct_vectors, keyed, matrix

# Vectors that the rotations are learned from, at most. All vectors are coded.
SAMPLE = 20_000
# Unrelated vectors that a table puts beside one vector, on average.
NEIGHBOURS = 32
# Vectors compared at once.
BLOCK_ROWS = 1024


def table_shape(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a substring and number of substrings."""
    bits = max(1, round(math.log2(max(vectors, 2) / NEIGHBOURS)))
    same = (1 - math.acos(threshold) / math.pi) ** bits  # a random hyperplane parts two vectors by their angle
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(same, 1 - 1e-12))))


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """Projection (``width`` x ``bits``) whose signs are the code; several rotations where bits exceed axes.

    The planes go through the origin, not the mean: a plane through the mean of one
    dense group would part vectors that are almost equal.
    """
    axes = np.linalg.svd(sample, full_matrices=False)[2].T
    projected, turns = sample @ axes, []
    random = np.random.default_rng(7)
    for _ in range(math.ceil(bits / axes.shape[1])):
        turn = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (left @ right).T
        turns.append(axes @ turn)
    return np.hstack(turns)[:, :bits]


def _codes(classes: DataFrame, projection: np.ndarray, bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            if batch.num_rows:
                unit = matrix(batch["embedding"])
                unit = np.pad(unit, ((0, 0), (0, max(0, len(projection) - unit.shape[1]))))[:, : len(projection)]
                signs = (unit @ projection > 0).reshape(len(unit), -1, bits)
                codes = (signs * weights).sum(2).astype(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1], codes.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.mapInArrow(run, f"first_id long, copies long, embedding {kind}, codes array<long>")


def _compare(threshold: float):
    """Links of each bucket, and for each linked vector one vector of its linked group."""

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts, sizes = groups_of(rows["bucket"].to_numpy())
        ids, copies, at = (rows[c].to_numpy() for c in ("first_id", "copies", "place"))
        block, lower, upper = (rows[c].to_numpy() for c in ("block", "lower", "upper"))
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        unit = matrix(rows["embedding"])
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            own = np.arange(start, start + size)
            across = lower[start] != upper[start]
            left = own[block[own] == lower[start]] if across else own
            right = own[block[own] == upper[start]] if across else own
            for part in np.array_split(left, math.ceil(len(left) / 512)) if len(left) else []:
                i, j = np.nonzero(unit[part] @ unit[right].T >= threshold)
                i, j = part[i], right[j]
                if not across:
                    i, j = i[i < j], j[i < j]
                # The first table that both share counts a pair.
                new = ~(codes[i, : at[start]] == codes[j, : at[start]]).any(1)
                i, j = i[new], j[new]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) if len(i) else 0
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64) if len(i) else 0
                labels = join_labels(labels, i, j) if len(i) else labels
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, ids[labels], links)], ["a", "b", "links"])

    return run


def near_duplicate_vectors(
    df: DataFrame, threshold: float = 0.95, recall: float = 0.99, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what the links connect.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked to it
    directly), ``component_id`` (smallest id reachable by links, its own included)
    and ``kept`` (it is that smallest one). Each reported link is exact: cosines are
    taken from the original vectors in double precision. Equal vectors are coded and
    compared once and count with all their copies. A vector that is null, zero, or
    holds a null or non-finite value links with nothing, and so does a row without
    an id, which is kept. Of vectors with unequal lengths, the shorter continues
    with zeros. Repeated ids are separate rows that share a component. Other columns
    are ignored. An empty table gives no rows.
    """
    rows = keyed(df, vec_id, embedding)
    classes = stored(distinct_vectors(rows).select("first_id", "copies", "embedding", "vector_key"))
    bits, tables = table_shape(classes.count(), threshold, recall)
    sample = bounded_sample(classes, "vector_key", SAMPLE)
    if len(sample):
        projection = learn_rotations(sample, bits * tables)
        coded = _codes(classes.select("first_id", "copies", "embedding"), projection, bits)
        placed = coded.select("*", F.posexplode("codes").alias("place", "code"))
        blocks = in_blocks(placed.withColumn("key", F.xxhash64("place", "code")), "key", "first_id", BLOCK_ROWS)
        found = stored(over_groups(blocks.drop("code"), "bucket", _compare(threshold), "a long, b long, links long"))
    else:
        found = df.sparkSession.createDataFrame([], "a long, b long, links long")
    links = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    members = components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    of_class = classes.drop("embedding").join(links, "first_id", "left").join(members, "first_id", "left")
    own = F.coalesce("root", "first_id", "vec_id")
    return (
        rows.drop("embedding")
        .join(of_class, "vector_key", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            own.alias("component_id"),
            F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.95."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
