"""Mix sources to wanted numbers of words by entropy balancing.

Every document starts at one copy. Its rate is changed as little as possible, counted
per word in relative entropy, so that each group of a margin (a source, a language)
comes to its target and no document exceeds ``most`` copies. The solution is an
exponential tilt with one multiplier per group; Newton steps on the convex dual find
the multipliers, each from one distributed sum. The rates are then rounded into whole
copies whose words add up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.llm.common import stored, table

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of one source and size that are ranked together.
RANKED_ROWS = 100_000
# Weights of the sources in order of their names, repeating; words taken in all; most copies of a document.
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2.0


def _key(column: str) -> Column:
    """The value as a text that is never null, so that nulls form a group."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Share out ``share`` of all words by weight; what a group cannot take goes to the others by weight.

    ``sizes`` has one row per group: ``key`` and ``words``. Groups take the weights in
    code point order of their names, nulls last. In the order of ``most * words /
    weight``, the groups that stop at their limit come first, so one running sum finds
    the level of the rest.
    """
    order = Window.orderBy(F.col("key") == "", "key")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1)
    groups = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("words"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("words").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = groups.withColumn("level", level)
    open_level = F.min_by(
        F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level")),
        F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("limit") / F.col("weight")),
    ).over(everything)
    own = F.least("limit", F.col("weight") * F.coalesce(open_level, F.lit(float("inf"))))
    return levels.select("key", own.alias("target"))


def tilted_rates(cells: DataFrame, targets: dict[str, DataFrame], most: float, steps: int = 60) -> DataFrame:
    """Append ``rate`` to ``cells`` (the margins' key columns and ``words``) so that every margin meets its targets.

    ``targets`` has for each margin a table of ``key`` and ``target``. With several
    margins, their groups take Newton steps in turn until all targets are met to a
    millionth, or ``steps`` have passed where the targets contradict each other.
    """
    cells = stored(cells)
    start = -F.log(F.lit(most - 1)) if most != 1 else F.lit(40.0)
    tilts = {m: stored(t.select(F.col("key").alias(m), "target", start.alias(f"tilt_{m}"))) for m, t in targets.items()}

    def rated() -> DataFrame:
        joined, total = cells, F.lit(0.0)
        for margin, tilt in tilts.items():
            joined, total = joined.join(tilt.drop("target"), margin), total + F.col(f"tilt_{margin}")
        return joined.withColumn("rate", most / (1 + F.exp(-total))).drop(*(f"tilt_{m}" for m in tilts))

    for step in range(steps):
        margin = list(tilts)[step % len(tilts)]
        slope = F.sum(F.col("words") * F.col("rate") * (1 - F.col("rate") / most))
        sums = rated().groupBy(margin).agg(F.sum(F.col("words") * F.col("rate")).alias("taken"), slope.alias("slope"))
        miss = F.col("target") - F.col("taken")
        # Near a limit the dual is flat, so a step is bounded; so is a tilt, at which the rate equals its limit.
        move = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), miss / F.greatest("slope", F.lit(1e-9))))
        tilt = F.greatest(F.lit(-40.0), F.least(F.lit(40.0), F.col(f"tilt_{margin}") + move))
        moved = tilts[margin].join(sums, margin)
        tilts[margin] = stored(moved.select(margin, "target", tilt.alias(f"tilt_{margin}"), (F.abs(miss) / (F.col("target") + 1)).alias("miss")))
        worst = tilts[margin].agg(F.max("miss")).first()[0]
        tilts[margin] = tilts[margin].drop("miss")
        settled = settled + 1 if step and (worst or 0) < 1e-6 else int((worst or 0) < 1e-6)
        if settled >= len(tilts):
            break
    return rated()


def whole_copies(sizes: DataFrame, passes: int = 6) -> DataFrame:
    """Round rates: ``extra`` says how many documents of a group and size get one copy more than ``floor(rate)``.

    ``sizes`` has ``cell``, ``size``, ``n`` and ``rate``. Every size first gets its share,
    rounded down. The missing words are then filled from the largest size that fits to the smallest.
    """
    by_cell = Window.partitionBy("cell")
    part = F.col("rate") - F.floor("rate")
    filled = sizes.withColumn("extra", F.floor(F.col("n") * part)).withColumn("goal", F.sum(F.col("n") * part * F.col("size")).over(by_cell))
    down = by_cell.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(passes):
        filled = filled.withColumn("open", F.col("goal") - F.sum(F.col("extra") * F.col("size")).over(by_cell))
        fits = (F.col("extra") < F.col("n")) & (F.col("size") <= F.col("open") + 0.5) & (F.col("size") > 0)
        filled = filled.withColumn("fits", fits.cast("int"))
        chosen = fits & (F.sum(F.col("fits") * F.col("size")).over(down) <= F.col("open") + 0.5)
        filled = filled.withColumn("extra", F.col("extra") + chosen.cast("int"))
    return filled.select("cell", "size", "n", F.floor("rate").alias("copies"), "extra")


def mix_sources(
    df: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """Whole copies of documents that bring each source to its weighted number of words.

    Returns one row per row of ``df``: ``doc_id``, ``size`` (its words; 0 for null),
    ``source_size``, ``target`` (words wanted of its source), ``copies`` and ``taken``
    (``copies * size``). Within a source every word has the same chance. Which documents
    get a further copy depends on the hash of their id, so reruns agree; rows that share
    an id and a size are interchangeable, unless ``row`` names a column that tells rows
    apart; it is then returned too. A null source is a source of its own. Empty
    texts have the copies of their source's rate and take no words.
    """
    keys = ["doc_id", row] if row else ["doc_id"]
    size = F.coalesce(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).cast("long"), F.lit(0))
    sized = stored(
        df.select(*keys, _key(source).alias("cell"), F.when(F.col("text").isNull(), 0).otherwise(size).alias("size"))
    )
    parts = max(1, sized.count() // RANKED_ROWS)
    placed = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), parts))
    counts = stored(placed.groupBy("cell", "size", "part").agg(F.count("*").alias("rows")))
    cells = counts.groupBy("cell").agg(F.sum(F.col("size") * F.col("rows")).cast("double").alias("words"))
    targets = stored(weighted_targets(cells.withColumnRenamed("cell", "key"), weights, share, most))
    rates = tilted_rates(cells, {"cell": targets}, most)
    sizes = counts.groupBy("cell", "size").agg(F.sum("rows").alias("n")).join(rates.select("cell", "rate"), "cell")
    # The extra copies of a size are dealt to its parts in proportion, without a rounding loss in the sum.
    upto = F.sum("rows").over(Window.partitionBy("cell", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    dealt = counts.join(whole_copies(sizes), ["cell", "size"]).withColumn("upto", upto)
    own = F.floor(F.col("extra") * F.col("upto") / F.col("n")) - F.floor(F.col("extra") * (F.col("upto") - F.col("rows")) / F.col("n"))
    totals = rates.select("cell", F.col("words").cast("long").alias("source_size")).join(
        targets.withColumnRenamed("key", "cell"), "cell"
    )
    chances = dealt.select("cell", "size", "part", "copies", own.alias("extra")).join(totals, "cell")
    slot = F.xxhash64("cell", "size", "part")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.xxhash64("doc_id"), *keys))
    copies = F.col("copies") + (F.col("rank") <= F.col("extra")).cast("long")
    ranked = placed.withColumn("slot", slot).withColumn("rank", rank)
    plan = chances.withColumn("slot", slot).drop("cell", "size", "part")
    return (
        ranked.join(plan, "slot")
        .withColumn("copies", copies)
        .select(*keys, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mix_sources(table(spark, folder, "documents"))
