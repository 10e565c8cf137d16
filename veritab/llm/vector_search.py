"""Nearest vectors through balanced posting lists.

A sample is split again and again at the median, which gives lists of equal size.
Each vector is stored in its nearest list and, near a boundary, in the next ones
too. A small graph over the list centres finds the lists of a vector; a query reads
those whose centre is not much farther than the nearest one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.llm.common import groups_of, in_blocks, over_groups, stored, table
from veritab.llm.vectors import bounded_sample, distinct_vectors, keyed, matrix

# The index is learned from at most so many vectors; every vector is indexed.
SAMPLE = 65_536
# Vectors of a list that the number of lists aims at, and the most lists (their centres are sent to every task).
LIST_ROWS = 512
MOST_LISTS = 4096
# A vector is stored in lists whose centre is at most so many times as far as the nearest, in so many at most.
STORE_RATIO, COPIES = 1.1, 2
# A query reads the lists whose centre is at most so many times as far as the nearest.
SEARCH_RATIO = 1.25
# Neighbours of a centre in the graph.
DEGREE = 24
BLOCK_ROWS = 4096


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Unit centres of ``lists`` equally large parts of the sample."""
    heap, serial = [(-len(sample), 0, np.arange(len(sample)))], 1
    while len(heap) < lists and -heap[0][0] > 1:
        rows = heapq.heappop(heap)[2]
        points = sample[rows]
        first = points[0]
        second = points[np.argmin(points @ first)]
        for _ in range(8):
            side = points @ (second - first) > np.median(points @ (second - first))
            if side.any() and not side.all():
                first, second = points[~side].mean(0), points[side].mean(0)
        order = np.argsort(points @ (second - first), kind="stable")
        for part in (order[: len(order) // 2], order[len(order) // 2 :]):
            heapq.heappush(heap, (-len(part), serial, rows[part]))
            serial += 1
    centres = np.array([sample[rows].mean(0) for _, _, rows in sorted(heap, key=lambda part: part[1])])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def centre_graph(centres: np.ndarray) -> np.ndarray:
    """Per centre its nearest others, and as many spread over all, which keep the graph connected."""
    count = len(centres)
    near = np.argsort(-(centres @ centres.T), axis=1)[:, : DEGREE + 1]
    far = np.random.default_rng(7).integers(0, count, (count, DEGREE // 4))
    following = (np.arange(count)[:, None] + 1) % count
    return np.hstack([near, far, following])


def lists_near(points: np.ndarray, centres: np.ndarray, graph: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph from each point's best known centre until the next one lies beyond ``ratio``.

    Returns the distances (infinite where the walk did not look) and the distance of the nearest.
    """
    distance = np.full((len(points), len(centres)), np.inf)
    open_ = distance.copy()
    start = np.linspace(0, len(centres) - 1, min(len(centres), DEGREE)).astype(int)
    distance[:, start] = open_[:, start] = np.sqrt(np.maximum(2 - 2 * points @ centres[start].T, 0))
    active = np.arange(len(points))
    while len(active):
        next_ = open_[active].argmin(1)
        go = open_[active, next_] <= ratio * distance[active].min(1) + 1e-12
        active, next_ = active[go], next_[go]
        open_[active, next_] = np.inf
        around = graph[next_]
        reached = np.sqrt(np.maximum(2 - 2 * np.einsum("qd,qnd->qn", points[active], centres[around]), 0))
        rows = active[:, None]
        new = np.isinf(distance[rows, around])
        open_[rows, around] = np.where(new, reached, open_[rows, around])
        distance[rows, around] = np.where(new, reached, distance[rows, around])
    return distance, distance.min(1)


def _placed(vectors: DataFrame, centres: np.ndarray, graph: np.ndarray, ratio: float, most: int) -> DataFrame:
    """``vectors`` (first column an id, second the vector) once per list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                points = matrix(batch["embedding"])
                points = np.pad(points, ((0, 0), (0, max(0, centres.shape[1] - points.shape[1]))))
                distance, nearest = lists_near(points[:, : centres.shape[1]], centres, graph, ratio)
                inside = distance <= ratio * nearest[:, None] + 1e-12
                if most < inside.shape[1]:
                    inside &= distance.argsort(1, kind="stable").argsort(1, kind="stable") < most
                row, place = np.nonzero(inside)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(place.astype(np.int64))], ["id", "embedding", "list"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, embedding {kind}, list long")


def _best(most: int):
    """The nearest stored vectors of each query within a part of a list."""

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts, sizes = groups_of(rows["part"].to_numpy())
        ids, asks, unit = rows["id"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False), matrix(rows["embedding"])
        for start, size in zip(starts, sizes, strict=True):
            own = np.arange(start, start + size)
            stored_, asking = own[~asks[own]], own[asks[own]]
            stored_ = stored_[np.argsort(ids[stored_])]
            if len(stored_) and len(asking):
                for part in np.array_split(asking, math.ceil(len(asking) / 512)):
                    score = unit[part] @ unit[stored_].T
                    order = np.argsort(-score, axis=1, kind="stable")[:, :most]  # by id where scores are equal
                    found = ids[stored_[order]].ravel()
                    asked = np.repeat(ids[part], order.shape[1])
                    score = np.take_along_axis(score, order, 1).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked, found, score)], ["query", "found", "score"])

    return run


def nearest_vectors(
    df: DataFrame, queries: str, nearest: int = 5, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``nearest`` rows by cosine of each row for which the SQL condition ``queries`` on ``vec_id`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of
    the original vectors in double precision; equal scores go to the smaller id. A
    row is no neighbour of itself. The search is approximate: it may miss a
    neighbour, but what it reports is exact, and fewer rows come back only where the
    table or the lists read hold fewer. Equal vectors are indexed and searched once,
    and their rows are put in afterwards. Vectors that are null, zero, or hold null
    or non-finite values take no part; neither do rows without an id. Of vectors with
    unequal lengths, the shorter continues with zeros. Other columns are ignored.
    """
    rows = keyed(df, vec_id, embedding).where("vector_key is not null")
    classes = stored(distinct_vectors(rows))
    asking = rows.where(queries).select(F.col("vec_id").alias("query_id"), "vector_key")
    vectors = classes.select(F.col("first_id").alias("id"), "embedding")
    lists = min(MOST_LISTS, max(1, classes.count() // LIST_ROWS))
    sample = bounded_sample(classes, "vector_key", SAMPLE)
    if not len(sample):
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = balanced_centres(sample, lists)
    graph = centre_graph(centres)
    asked = classes.join(asking, "vector_key", "left_semi").select(F.col("first_id").alias("id"), "embedding")
    index = in_blocks(_placed(vectors, centres, graph, STORE_RATIO, COPIES), "list", "id", BLOCK_ROWS, pairs=False)
    parts = index.select("list", "block", "part").distinct()
    looked = _placed(asked, centres, graph, SEARCH_RATIO, lists).join(parts, "list")
    both = index.select("part", "id", "embedding", F.lit(False).alias("asks")).union(
        looked.select("part", "id", "embedding", F.lit(True))
    )
    found = over_groups(both, "part", _best(nearest + 1), "query long, found long, score double")
    # A vector of two lists is found twice, and its scores may differ in the last bit.
    found = found.groupBy("query", "found").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    first = Window.partitionBy("vector_key").orderBy("vec_id")
    members = (
        rows.select("vector_key", "vec_id")
        .withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= nearest + 1)
        .join(classes.select("vector_key", "first_id"), "vector_key")
        .select(F.col("first_id").alias("found"), F.col("vec_id").alias("member"))
    )
    # One more than wanted, since the row itself may be among them.
    top = found.join(members, "found").withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1)
    answers = (
        asking.join(classes.select("vector_key", F.col("first_id").alias("query")), "vector_key")
        .join(top.drop("n", "found"), "query")
        .where("member <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "member"))
    return (
        answers.withColumn("rank", rank)
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", F.col("member").alias("vec_id"), "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of the ``embeddings`` table."""
    return nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 50 = 0")
