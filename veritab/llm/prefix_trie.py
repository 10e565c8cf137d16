"""Prefix tree of conversations that are rebuilt from a shared head and their own turns.

A turn is a reference to its content (a digest of role and text) and a factor of a
product that can be put together from parts. The product of a rebuilt conversation
comes from the product of its base's head and the quotient of two of its own
prefixes, so no rebuilt text is ever made. Equal products are one node of the tree,
and the stored references of its last turns prove it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.llm.common import stored, table

# A conversation starts with the first turns of the first conversation of its block of ids.
BLOCK, LONGEST_HEAD = 100, 5
# Products are polynomials over this field, one for each base.
PRIME = (1 << 31) - 1
LANES = range(3)


def _shifted(value: Column, base: int, places: Column) -> Column:
    """``value`` times ``base`` to the power ``places`` (below 2^36)."""
    for digit in range(0, 36, 6):
        powers = F.expr(f"array({', '.join(f'{pow(base, d << digit, PRIME)}L' for d in range(64))})")
        value = value * F.get(powers, F.shiftright(places, digit).bitwiseAND(F.lit(63)).cast("int")) % PRIME
    return value


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns, sorted over all partitions: ``conv_id``, ``ref``, ``size`` and ``at``, which grows in that order.

    Texts are only moved where several different ones share a turn number; these are
    ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("ref"),
    )
    several = turns.groupBy(F.col("conv_id").alias("tied_id"), F.col("turn").alias("tied_turn")).agg(F.min("ref").alias("low"), F.max("ref").alias("high"))
    same = (F.col("conv_id") == F.col("tied_id")) & F.col("turn").eqNullSafe(F.col("tied_turn"))
    order = [F.when(F.col("low").isNotNull(), F.col(c)).alias(f"tied_{c}") for c in ("role", "text")]
    size = F.length("text").cast("long").alias("size")
    light = turns.join(several.where("low <> high"), same, "left").select("conv_id", "turn", *order, "ref", size)
    # Equal rows are dealt out by a number of their own, since one row may be repeated very often.
    keys = ["conv_id", "turn", "tied_role", "tied_text", "ref", "copy"]
    spread = stored(light.withColumn("copy", F.monotonically_increasing_id())).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(spread.select("conv_id", "ref", "size", F.monotonically_increasing_id().alias("at")))


def with_products(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Number the turns of each conversation from 1 and append the product (``p0`` ...) and text length of all up to each.

    A conversation may span many partitions: each part is multiplied by itself, and the
    products of the parts before it are then put in front.
    """
    turns = turns.withColumn("part", F.shiftright("at", 33))
    inside = Window.partitionBy("conv_id", "part").orderBy("at")
    place = turns.withColumn("place", F.row_number().over(inside).cast("long"))
    for i in LANES:
        factor = F.pmod(F.xxhash64("ref", F.lit(i)), F.lit(PRIME))
        place = place.withColumn(f"p{i}", F.sum(_shifted(factor, bases[i], F.col("place"))).over(inside) % PRIME)
    place = place.withColumn("total", F.sum("size").over(inside))
    last = [F.max_by(f"p{i}", "place").alias(f"q{i}") for i in LANES]
    parts = place.groupBy("conv_id", "part").agg(F.max("place").alias("turns"), F.max("total").alias("chars"), *last)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    parts = parts.withColumn("before", F.coalesce(F.sum("turns").over(earlier), none))
    for i in LANES:
        moved = _shifted(F.col(f"q{i}"), bases[i], F.col("before"))
        parts = parts.withColumn(f"q{i}", F.coalesce(F.sum(moved).over(earlier) % PRIME, none))
    parts = parts.withColumn("chars", F.coalesce(F.sum("chars").over(earlier), none)).drop("turns")
    return place.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        (F.col("before") + F.col("place")).alias("place"),
        *(((F.col(f"q{i}") + _shifted(F.col(f"p{i}"), bases[i], F.col("before"))) % PRIME).alias(f"p{i}") for i in LANES),
        (F.col("chars") + F.col("total")).alias("total"),
        "size",
        "ref",
    )


def rebuilt_prefixes(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """One row for every prefix of every rebuilt conversation, the empty one included.

    ``node`` names the prefix by its length and product; ``before`` counts the code
    points ahead of its last turn, ``whole`` those of the whole rebuilt conversation.
    """
    zero = F.lit(0).cast("long")
    fields = ["place", *(f"p{i}" for i in LANES), "total", "size", "ref"]
    first = F.sort_array(F.collect_list(F.when(F.col("place") <= LONGEST_HEAD, F.struct(*fields))))  # five at most
    own = turns.groupBy("conv_id").agg(F.max("place").alias("n"), F.max("total").alias("chars"), first.alias("first"))
    head = F.crc32(F.col("conv_id").cast("string")) % (LONGEST_HEAD + 1)
    base = own.select(F.col("conv_id").alias("base"), F.col("first").alias("shared"))
    both = own.withColumn("head", head).withColumn("base", F.col("conv_id") - F.col("conv_id") % BLOCK).join(base, "base", "left")
    both = both.withColumn("taken", F.least("head", F.coalesce(F.size("shared"), F.lit(0))))

    def up_to(turns_of: str, count: str, field: str) -> Column:
        """The product or length of the first ``count`` turns."""
        return F.coalesce(F.when(F.col(count) > 0, F.get(turns_of, F.col(count).cast("int") - 1)[field]), zero)

    totals = ["total", *(f"p{i}" for i in LANES)]
    both = both.select(
        "conv_id",
        "head",
        "taken",
        "shared",
        (F.col("taken") + F.greatest(F.col("n") - F.col("head"), zero)).alias("length"),
        (up_to("shared", "taken", "total") + F.when(F.col("n") > F.col("head"), F.col("chars") - up_to("first", "head", "total")).otherwise(0)).alias("whole"),
        *(up_to("shared", "taken", f).alias(f"shared_{f}") for f in totals),
        *(up_to("first", "head", f).alias(f"own_{f}") for f in totals),
    )
    root = F.struct(*(F.lit(None).cast("binary").alias(f) if f == "ref" else zero.alias(f) for f in fields))
    turns_before = F.when(F.col("taken") > 0, F.slice("shared", F.lit(1), F.col("taken").cast("int")))
    heads = both.withColumn("turn", F.explode(F.concat(F.array(root), F.coalesce(turns_before, F.array().cast(f"array<{_type(turns)}>")))))
    heads = heads.select("conv_id", "length", "whole", "turn.*").withColumnRenamed("place", "depth")
    after = turns.join(both.drop("shared"), "conv_id").where("place > head")
    moved = []
    for i in LANES:
        back = F.expr(f"array({', '.join(f'{pow(bases[i], -d, PRIME)}L' for d in range(LONGEST_HEAD + 1))})")
        rest = F.pmod(F.col(f"p{i}") - F.col(f"own_p{i}"), F.lit(PRIME)) * F.get(back, (F.col("head") - F.col("taken")).cast("int"))
        moved.append(((F.col(f"shared_p{i}") + rest) % PRIME).alias(f"p{i}"))
    total = F.col("shared_total") + F.col("total") - F.col("own_total")
    tails = after.select(
        "conv_id", "length", "whole", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), *moved, total.alias("total"), "size", "ref"
    )
    return heads.unionByName(tails).select(
        "conv_id",
        "depth",
        F.concat_ws(".", "depth", *(f"p{i}" for i in LANES)).alias("node"),
        "ref",
        (F.col("total") - F.col("size")).alias("before"),
        "whole",
        (F.col("depth") == F.col("length")).alias("ends"),
    )


def _type(turns: DataFrame) -> str:
    return "struct<place:bigint," + ",".join(f"p{i}:bigint" for i in LANES) + ",total:bigint,size:bigint,ref:binary>"


def _bases() -> Iterator[tuple[int, ...]]:
    random = np.random.default_rng(23)
    while True:
        yield tuple(int(b) for b in random.integers(1 << 20, PRIME, len(LANES)))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node, a batch at a time."""
    for batch in batches:
        if batch.num_rows:
            node = batch["node"]
            starts = np.r_[0, 1 + np.flatnonzero(pc.not_equal(node[1:], node[:-1]).to_numpy(zero_copy_only=False))]
            ids = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(node)], pa.int32()), batch["conv_id"].cast(pa.string()))
            at = pa.array(starts)
            yield pa.RecordBatch.from_arrays([node.take(at), batch["conv_id"].take(at), pc.binary_join(ids, ",")], ["node", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node in order, holding one piece at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if name == node:
                state.update(b"," + ids.encode())
            else:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order with commas between."""
    ends = prefixes.where("ends").select("node", "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node string, ends_sha256 string")


def conversation_trie(conversations: DataFrame, bases: Iterator[tuple[int, ...]] | None = None) -> DataFrame:
    """The prefix tree of all rebuilt conversations, one row per node.

    Conversation ``c`` is rebuilt as the first ``crc32(c) % 6`` turns of the first
    conversation of its hundred, followed by its own turns after as many. A node is a
    distinct sequence of rebuilt turns; its members are the conversations that start
    with it. ``conv_id`` is the smallest member, ``saved_tokens`` what its subtree saves
    in code points when shared turns are kept once, and ``ends_sha256`` names the
    members that end there.

    Turns are ordered by ``turn`` (null first), then role and text. A null role or text
    counts as empty, repeated rows as turns of their own, and rows without a ``conv_id``
    take no part. Other columns are ignored. Without conversations there is no node.
    """
    turns = ordered_turns(conversations)
    for chosen in bases or _bases():
        prefixes = stored(rebuilt_prefixes(with_products(turns, chosen), chosen))
        nodes = stored(
            prefixes.groupBy("node", "depth").agg(
                F.min("conv_id").alias("owner"),
                F.min("before").alias("before"),
                F.every(F.col("ends")).alias("closed"),
                F.min("ref").alias("low"),
                F.max("ref").alias("high"),
            )
        )
        # If all members of every node agree on the last turn, they agree on all turns.
        if nodes.where("low <> high").isEmpty():
            break
    # The nodes with the same smallest member form a chain that runs to the end of its turns.
    chains = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min(F.struct("depth", "before")).alias("top"), F.max(F.struct("depth", "closed"))["closed"].alias("leaf")
    )
    members = prefixes.join(chains, "conv_id", "left")
    starts_below = ~F.col("ends") & (F.col("depth") + 1 >= F.col("top.depth"))
    shared = F.greatest(F.coalesce("top.before", "whole") - F.col("before"), F.lit(0))
    figures = members.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(starts_below).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("top").isNull() | (F.col("depth") < F.col("top.depth")), shared).otherwise(0)).alias("saved_tokens"),
    )
    above = members.where("depth = top.depth - 1").select("node", F.col("conv_id"), (F.col("depth") + 1).alias("depth"))
    parents = above.join(nodes.select("node", F.col("owner").alias("parent")), "node").drop("node")
    return (
        figures.join(parents, ["conv_id", "depth"], "left")
        .join(ends_digests(prefixes), "node", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of the ``conversations`` table."""
    return conversation_trie(table(spark, folder, "conversations"))
