"""Standard concepts that resemble the concepts filers define themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.plans.tables import read_table

# Share of words that two names must have in common.
LEAST_SIMILARITY = 0.5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The best standard concept of each custom one, by comparing all pairs of names.
CUSTOM_CONCEPT_MATCHES_SQL = f"""
WITH words AS (
    SELECT DISTINCT custom, tag, list_distinct(regexp_extract_all(translate(
        regexp_replace(tag, '([A-Z])', '|\\1', 'g'), '{_CAPITALS}', '{_CAPITALS.lower()}'), '[^|]+')) AS words
    FROM tag),
pairs AS (
    SELECT c.tag AS custom_name, s.tag AS standard_name,
           len(list_intersect(c.words, s.words)) AS common, len(c.words) + len(s.words) AS either
    FROM words c, words s WHERE c.custom = 1 AND s.custom = 0),
best AS (
    SELECT custom_name, standard_name, common / (either - common) AS similarity FROM pairs
    WHERE common > 0 AND common / (either - common) >= {LEAST_SIMILARITY}
    QUALIFY row_number() OVER (PARTITION BY custom_name ORDER BY common / (either - common) DESC, standard_name) = 1),
facts AS (
    SELECT tag, count(*) AS n FROM num
    WHERE (tag, version) IN (SELECT (tag, version) FROM tag WHERE custom = 1) GROUP BY tag)
SELECT custom_name, standard_name, similarity, coalesce(n, 0) AS n_facts FROM best LEFT JOIN facts ON tag = custom_name
"""


def name_words(name: str = "tag"):
    """The different words of a name, cut before each capital letter, in lower case and in order."""
    words = F.filter(F.split(name, "(?=[A-Z])"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.translate(word, _CAPITALS, _CAPITALS.lower()))))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of the word sets ``words`` of both sides with a Jaccard similarity of ``least`` or more.

    Sets that similar share one of their rarest words: of ``n`` words, those ahead of
    the ``least * n`` most frequent ones and one more. Only sets that do, and whose sizes
    allow it, are compared. Returns ``left``, ``right`` and ``similarity``.
    """
    # Each word with its number of sets; the rarest of a set come first.
    sides = left.select("words", F.lit(True).alias("of_left")).union(right.select("words", F.lit(False).alias("of_left")))
    each = sides.select("words", "of_left", F.explode("words").alias("word"))
    often = each.groupBy("word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("words", "of_left").orderBy("n", "word"))
    first = F.size("words") - F.ceil(F.size("words") * least) + 1
    rare = each.join(often, "word").withColumn("rank", rank).where(F.col("rank") <= first).drop("rank", "n")
    a = rare.where("of_left").select("word", F.col("words").alias("left"))
    b = rare.where("not of_left").select("word", F.col("words").alias("right"))
    sizes = (F.size("left") >= F.size("right") * least) & (F.size("right") >= F.size("left") * least)
    pairs = a.join(b, "word").where(sizes)
    both = F.size(F.array_intersect("left", "right"))
    similarity = both / (F.size("left") + F.size("right") - both)
    return pairs.select("left", "right", similarity.alias("similarity")).where(F.col("similarity") >= least).distinct()


def custom_concept_matches(tag: DataFrame, num: DataFrame) -> DataFrame:
    """For each concept that filers defined themselves, the standard one whose name shares most words.

    Names with the same words are compared once. Ties go to the first standard name.
    ``n_facts`` counts the numbers reported under the filers' own definitions.
    """
    named = tag.select("tag", "version", "custom", name_words().alias("words")).where("size(words) > 0")
    standard = named.where("custom = 0").groupBy("words").agg(F.min("tag").alias("standard_name"))
    custom = named.where("custom = 1").select("tag", "words").distinct()
    pairs = similar_sets(custom.select("words").distinct(), standard, LEAST_SIMILARITY)
    ranked = pairs.join(standard, pairs["right"] == standard["words"]).select("left", "similarity", "standard_name")
    best = ranked.groupBy(F.col("left").alias("words")).agg(F.min(F.struct((-F.col("similarity")).alias("apart"), "standard_name")).alias("best"))
    used = num.groupBy("tag", "version").agg(F.count("*").alias("n"))
    own = tag.where("custom = 1").select("tag", "version").distinct()
    facts = used.join(own, ["tag", "version"]).groupBy("tag").agg(F.sum("n").alias("n_facts"))
    return (
        custom.join(best, "words")
        .join(facts, "tag", "left")
        .select(
            F.col("tag").alias("custom_name"),
            F.col("best.standard_name").alias("standard_name"),
            (-F.col("best.apart")).alias("similarity"),
            F.coalesce("n_facts", F.lit(0)).alias("n_facts"),
        )
    )


def custom_concept_matches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return custom_concept_matches(read_table(spark, tables_dir, "tag"), read_table(spark, tables_dir, "num"))
