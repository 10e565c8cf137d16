"""Helpers shared by the text and vector operators: stored steps, byte-bounded batches, grouped scans, components."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text handled at once by a Python task. One longer text is handled alone.
TEXT_BYTES = 1 << 20
# Bits of the filter that is sent to every task (8 MB).
FILTER_BITS = 1 << 26


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors see. A session that names none (a local trial) gets a new one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back without its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``TEXT_BYTES`` of text, or items of a list, whatever the length of its rows."""
    for batch in batches:
        values = batch[column]
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
            yield batch.slice(start, end - start)


def with_text_columns(df: DataFrame, fields: str, function: Callable[[pa.Array], list[pa.Array]], text: str = "text") -> DataFrame:
    """Append the columns ``fields`` that ``function`` computes from the column ``text``.

    A column of the same name is replaced; all others stay.
    """
    added = StructType.fromDDL(fields)
    kept = df.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            columns = [*batch.columns, *function(batch[text])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def picked(df: DataFrame, doc_id: str, most: int) -> DataFrame:
    """At most ``most`` ids of ``df``, spread over all of them and the same in every run."""
    ids = df.select(doc_id).where(F.col(doc_id).isNotNull()).distinct()
    return ids.orderBy(F.xxhash64(doc_id), doc_id).limit(most)


def with_possible(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Append ``possible``: false only where no row of ``keys`` has the values of ``columns``.

    The keys become a bitmap of fixed size that every task gets, so most rows without a
    match are told apart before a shuffle. A few false hits remain for an exact join; the
    more keys there are, the more rows are left to it.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    marked = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
    bitmap = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(_byte, _place)").bitwiseAND(F.lit(1)) == 1
    placed = df.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_bucket", "left")
    placed = placed.withColumn("_byte", byte).withColumn("_place", (place % 8).cast("int"))
    return placed.withColumn("possible", F.coalesce(bit, F.lit(False))).drop("_bucket", "_bits", "_byte", "_place")


def over_groups(df: DataFrame, key: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``function`` on tables of whole groups of ``key`` (a long that is never null).

    Many small groups share a call, so the cost of a call is not paid per group. A
    group must fit in memory: ``in_blocks`` bounds it beforehand.
    """
    columns = [key, *(c for c in df.columns if c != key)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            if held and held[-1].column(0)[-1].as_py() != keys[0]:
                yield from function(pa.Table.from_batches(held).combine_chunks())
                held = []
            last = int(np.flatnonzero(keys == keys[-1])[0])
            if last:
                yield from function(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            held.append(batch.slice(last))
        if held:
            yield from function(pa.Table.from_batches(held).combine_chunks())

    return df.select(columns).repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(keys)])


def in_blocks(df: DataFrame, key: str, row_id: str, rows: int, pairs: bool = True) -> DataFrame:
    """Split each group of ``key`` into blocks of about ``rows`` rows.

    With ``pairs``, all pairs of blocks are dealt out: the result has ``bucket`` (one
    pair of blocks) in place of ``key``, ``block`` (the row's own), and ``lower`` and
    ``upper`` (the pair). Any two rows of a group meet in the pair of their blocks; a
    group of one block is one bucket. Without it, ``key`` stays, and each row is in
    one ``part``. Only groups that need several blocks are joined back; they are few.
    """
    large = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows)
    counted = df.join(large.select(key, F.ceil(F.col("_n") / rows).alias("_blocks")), key, "left").withColumn(
        "_blocks", F.coalesce("_blocks", F.lit(1))
    )
    blocks = counted.withColumn("block", F.pmod(F.xxhash64(row_id), "_blocks"))
    if not pairs:
        return blocks.withColumn("part", F.xxhash64(key, "block")).drop("_blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (
        blocks.withColumn("_other", other)
        .withColumn("lower", F.least("block", "_other"))
        .withColumn("upper", F.greatest("block", "_other"))
        .withColumn("bucket", F.xxhash64(key, "lower", "upper"))
        .drop("_blocks", "_other", key)
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``; longs): ``node`` and its smallest reachable ``root``.

    Alternates two steps: each node hands its larger neighbours to its smallest
    one, then each node hands its smaller neighbours to the smallest. Every edge
    ends at a root after a number of rounds that grows with the logarithm of the
    longest path. Each round is a few grouped joins and is stored, so a lost
    executor repeats one round at most. Nodes without an edge do not appear.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = stored(ends), None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        first = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(first, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stored(small.union(first.select("a", F.col("m").alias("b"))).distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def spans_at(offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of the lists ``picks``, one after the other, and the offsets of the result.

    List ``i`` holds the items from ``offsets[i]`` to ``offsets[i + 1]``.
    """
    lengths = np.diff(offsets)[picks]
    ends = np.r_[0, np.cumsum(lengths)]
    return np.arange(ends[-1]) + np.repeat(offsets[:-1][picks] - ends[:-1], lengths), ends


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups that the links ``left``-``right`` connect; a group's label is its smallest index."""
    while True:
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            return labels
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (deeper := labels[labels]).tolist() != labels.tolist():
            labels = deeper
