"""Texts that share most of their word sequences: MinHash candidates, Bayesian pruning, exact verification.

Each text is the set of its runs of five words. Texts that agree on a band of
MinHash values are candidates. Their remaining values are compared a few at a time,
and a pair is dropped once its similarity is unlikely to reach the threshold given
the agreements so far. What remains is grouped, and within each group all pairs are
verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import components, groups_of, in_blocks, join_labels, over_groups, stored, table, text_slices, with_possible

# With 16 bands of 5 values, a pair at a similarity of 0.8 shares a band with a probability of 0.998.
BANDS, BAND_SIZE = 16, 5
HASHES = BANDS * BAND_SIZE
# Values compared before the next decision on a pair.
STEP = 16
# A pair is dropped when its posterior probability of reaching the threshold is below this.
TOLERANCE = 1e-4
SIGNATURE_ROWS, TEXT_ROWS = 4096, 512

_FACTORS = (np.random.default_rng(11).integers(0, 1 << 32, HASHES, dtype=np.uint64) | 1).astype(np.uint32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (cut at white space) of all texts, and the offsets of each text's words."""
    texts = pc.utf8_trim_whitespace(pc.fill_null(texts, ""))
    words = pc.utf8_split_whitespace(texts)
    counts = np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0, 0, pc.list_value_length(words))
    flat = words.flatten()
    if (counts == 0).any():
        flat = flat.filter(pc.not_equal(flat, ""))
    coded = flat.dictionary_encode()
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashed[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64), np.r_[0, np.cumsum(counts)]


def shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words in text order, repeats included, and each text's offsets.

    A text of fewer words is one run; a text without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    # One run starts at each word that has enough words after it, or at the first word of a short text.
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.r_[0, np.cumsum(runs)]
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    mixed = np.zeros(len(at), np.uint64)
    for i in range(width):
        inside = at + i < last
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[np.minimum(at + i, len(words) - 1)], i)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32)), ends


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit key of its word sequence, how many different runs it has, its MinHash values cut to a byte each, and its band keys."""
    for batch in text_slices(batches):
        runs, offsets = shingles(batch["text"], width)
        counts = np.diff(offsets)
        of_text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        new = ~pd.Series(runs + of_text * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
        full = np.flatnonzero(counts)
        starts = offsets[:-1][full]
        place = (np.arange(len(runs)) - np.repeat(offsets[:-1], counts)).astype(np.uint64)
        keys = [np.add.reduceat(runs * (place * np.uint64(a) + np.uint64(b)), starts) if len(full) else runs for a, b in ((2, 1), (0x9E3779B97F4A7C16, 0xC2B2AE3D27D4EB4F))]
        short, lowest = runs.astype(np.uint32), np.zeros((len(full), HASHES), np.uint32)
        for i, factor in enumerate(_FACTORS if len(full) else ()):
            lowest[:, i] = np.minimum.reduceat(short * factor, starts)
        lowest *= np.uint32(0x85EBCA6B)
        bands = np.zeros((len(full), BANDS), np.uint64)
        for i in range(BAND_SIZE):
            bands = (bands ^ lowest[:, i::BAND_SIZE]) * np.uint64(0xFF51AFD7ED558CCD)
            bands ^= bands >> np.uint64(29)
        bands += np.arange(BANDS, dtype=np.uint64)
        signature = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(HASHES), len(full), [None, pa.py_buffer((lowest >> np.uint32(24)).astype(np.uint8).tobytes())]
        ).cast(pa.binary())
        ends = pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS)
        place_of = np.full(len(counts), -1)
        place_of[full] = np.arange(len(full))
        row = pa.array(place_of, mask=place_of < 0)  # a text without words has nulls
        found = [
            *(pa.array(key[: len(full)].view(np.int64)) for key in keys),
            pa.array(np.bincount(of_text[new].astype(np.int64), minlength=len(counts))[full]),
            signature,
            pa.ListArray.from_arrays(ends, pa.array(bands.view(np.int64).ravel())),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], *(column.take(row) for column in found)],
            ["doc_id", "text_hash", "node", "high", "runs", "signature", "bands"],
        )


def least_agreements(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values, the agreements that keep a pair.

    With a uniform prior, the similarity after ``m`` agreements of ``h`` is at least
    ``t`` with the probability that ``h + 1`` trials at ``t`` succeed ``m`` times at most.
    """
    same = threshold + (1 - threshold) / 256  # unequal values still agree in one byte of 256
    least = {}
    for h in range(STEP, HASHES + 1, STEP):
        chance = np.cumsum([math.comb(h + 1, m) * same**m * (1 - same) ** (h + 1 - m) for m in range(h + 1)])
        least[h] = int(np.searchsorted(chance, tolerance))
    return least


def _candidates(threshold: float):
    least = least_agreements(threshold)

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts, sizes = groups_of(rows["bucket"].to_numpy())
        ids, runs = rows["node"].to_numpy(), rows["runs"].to_numpy()
        signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), HASHES)

        def alive(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Places of the pairs that no comparison rules out."""
            small, large = np.minimum(runs[left], runs[right]), np.maximum(runs[left], runs[right])
            on = np.flatnonzero(small >= large * threshold - 1e-3)  # sets of more unequal sizes cannot be similar enough
            agreed = np.zeros(len(left), np.int64)
            for h, least_now in least.items():
                agreed[on] += (signature[left[on], h - STEP : h] == signature[right[on], h - STEP : h]).sum(1)
                on = on[agreed[on] >= least_now]
            return on

        group = np.repeat(np.arange(len(starts)), sizes)
        first, others = np.repeat(starts, sizes), np.arange(len(ids))
        first, others = first[first != others], others[first != others]
        links = alive(first, others)
        labels = join_labels(np.arange(len(ids)), first[links], others[links])
        open_groups = np.unique(group[np.setdiff1d(others, others[links])])
        for start, size in zip(starts[open_groups], sizes[open_groups], strict=True):
            for one in range(start + 1, start + size - 1 if size > 2 else start):
                apart = np.arange(one + 1, start + size)
                apart = apart[labels[apart] != labels[one]]  # what is connected already needs no comparison
                if len(apart) and len(hits := alive(np.full(len(apart), one), apart)):
                    own = labels[start : start + size] - start
                    labels[start : start + size] = start + join_labels(own, np.full(len(hits), one - start), apart[hits] - start)
        some = labels != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[labels[some]])], ["a", "b"])

    return run


def _shared(runs: np.ndarray, doc: np.ndarray, left: int, count: int) -> np.ndarray:
    """How many different runs each of the first ``left`` texts shares with each text; a run occurs once per text."""
    _, column, often = np.unique(runs, return_inverse=True, return_counts=True)
    common = np.flatnonzero(often > 1)
    rank = np.full(len(often), -1)
    rank[common] = np.arange(len(common))
    column, doc = rank[column][rank[column] >= 0], doc[rank[column] >= 0]
    total, width = np.zeros((left, count), np.float32), max(1, (1 << 23) // count)
    for at in range(0, len(common), width):
        inside = (column >= at) & (column < at + width)
        has = np.zeros((count, min(width, len(common) - at)), np.float32)
        has[doc[inside], column[inside] - at] = 1
        total += has[:left] @ has.T
    return total


def _verify(threshold: float, width: int):
    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts, sizes = groups_of(rows["bucket"].to_numpy())
        nodes, block, lower, upper = (rows[c].to_numpy() for c in ("node", "block", "lower", "upper"))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            own = start + np.unique(nodes[start : start + size], return_index=True)[1]  # a repeated row once
            size, across = len(own), lower[start] != upper[start]
            if across:  # the lower block first
                own = own[np.argsort(block[own] != lower[start], kind="stable")]
            left = int((block[own] == lower[start]).sum())
            part = rows.take(pa.array(own))
            runs, offsets = shingles(part["text"].combine_chunks(), width)
            doc = np.repeat(np.arange(size), np.diff(offsets))
            order = np.lexsort((runs, doc))
            runs, doc = runs[order], doc[order]
            new = np.r_[True, (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])]
            runs, doc = runs[new], doc[new]
            each = np.bincount(doc, minlength=size)
            both = _shared(runs, doc, left, size)
            i, j = np.nonzero(both >= threshold * (each[:left, None] + each[None] - both) - 1e-3)
            keep = j >= left if across else i < j
            i, j = i[keep], j[keep]
            ids, copies = part["node"].to_numpy(), part["copies"].to_numpy()
            links = np.bincount(i, copies[j], size) + np.bincount(j, copies[i], size)
            labels, some = join_labels(np.arange(size), i, j), links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[labels[some]]), pa.array(links[some].astype(np.int64))], ["a", "b", "links"]
            )

    return run


def similar_texts(df: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Link texts whose sets of word runs have a Jaccard similarity of at least ``threshold``.

    ``df`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_links`` (other rows linked to it directly),
    ``class_id`` (smallest id reachable by links, its own included) and ``kept`` (it
    is that smallest one). Every link is verified on the whole texts. Words are cut at
    white space and compared exactly; a text of fewer than ``width`` words is one run.
    Texts with the same words in the same order are compared once and count with all
    their copies. A null or blank text links with nothing, and so does a row without
    an id, which is kept. Repeated ids are separate rows that share a class.
    """
    rows = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, node long, high long, runs long, signature binary, bands array<long>"
    signed = stored(rows.mapInArrow(lambda batches: _signatures(batches, width), schema))
    classes = stored(
        signed.where("node is not null and doc_id is not null")
        .groupBy("node", "high")
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("runs", "signature", "bands")),
        )
    )
    bands = classes.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 1")
    banded = with_possible(classes.select("node", "runs", "signature", F.explode("bands").alias("band")), bands, "band")
    banded = banded.where("possible").drop("possible")
    buckets = in_blocks(banded, "band", "node", SIGNATURE_ROWS).drop("block", "lower", "upper")
    near = components(over_groups(buckets, "bucket", _candidates(threshold), "a long, b long"))
    members = near.union(near.select("root", "root").distinct())
    compared = stored(classes.select("node", "copies", "first.*").join(members, "node"))
    candidates = with_possible(rows, compared, "doc_id", "text_hash").where("possible").drop("possible")
    blocks = in_blocks(candidates.join(compared, ["doc_id", "text_hash"]), "root", "node", TEXT_ROWS)
    found = stored(
        over_groups(blocks.drop("doc_id", "text_hash"), "bucket", _verify(threshold, width), "a long, b long, links long")
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = (
        classes.select("node", "high", "copies", F.col("first.doc_id").alias("first_id"))
        .join(links, "node", "left")
        .join(components(found.select("a", "b")), "node", "left")
        .where("copies > 1 or links > 0")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    own = F.coalesce("class_id", "doc_id")
    return (
        signed.select("doc_id", "node", "high")
        .join(linked.join(smallest, "root").drop("root", "first_id"), ["node", "high"], "left")
        .select(
            "doc_id",
            F.when(F.col("doc_id").isNull(), 0)
            .otherwise(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)))
            .alias("n_links"),
            F.when(F.col("doc_id").isNotNull(), own).alias("class_id"),
            F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"),
        )
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-equal texts in the ``documents`` table."""
    return similar_texts(table(spark, folder, "documents"))
