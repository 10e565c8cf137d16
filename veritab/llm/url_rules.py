"""Filter urls by a rule list, and by association rules learned from what the list decides.

The list decides the urls that it covers. Their parts (names of the host, segments of
the path, keys of the query) and decisions are mined for frequent combinations; those
that predict a decision well enough become rules for the urls that the list leaves
open. A learned rule is filed under its rarest part, so a url meets only rules of which
it has that part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import stored, table

ALLOW, BLOCK = "allow", "block"
# Least share of the decided urls that hold a combination, and least share of those that it predicts.
SUPPORT, CONFIDENCE = 0.01, 0.8


@dataclass(frozen=True)
class ListRule:
    """A decision on a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    ListRule(BLOCK, "net", "/"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty for null and without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def list_rule(rules: tuple[ListRule, ...], of: str) -> Column:
    """The text (``of`` = "rule") or verdict of the longest rule that fits ``host`` and ``path``, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fitting = F.when(own & F.col("path").startswith(rule.path), str(rule) if of == "rule" else rule.verdict).otherwise(fitting)
    return fitting


def url_parts(url: str = "url") -> Column:
    """Different parts of a url: ``h:`` names of the host, ``p:`` segments of the path, ``q:`` keys of the query."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"\?([^#]*)", 1)
    kinds = (
        ("h:", F.split("host", r"\.")),
        ("p:", F.split(F.lower("path"), "/")),
        ("q:", F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))),
    )
    named = [F.transform(F.filter(parts, lambda p: p != ""), lambda p, k=kind: F.concat(F.lit(k), p)) for kind, parts in kinds]
    return F.array_distinct(F.concat(*named))


def learn_rules(decided: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from ``parts`` and ``verdict``: ``filed`` (the rarest part), ``needs``, ``verdict``, ``confidence``, ``support``.

    A rule is left out if it predicts no better than the same rule without one of its parts.
    """
    baskets = stored(decided.select(F.concat("parts", F.array(F.concat(F.lit("="), "verdict"))).alias("items")))
    if baskets.isEmpty():
        return decided.sparkSession.createDataFrame(
            [], "filed string, needs array<string>, verdict string, confidence double, support double"
        )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = stored(
        model.associationRules.withColumn("verdict", F.element_at("consequent", 1))
        .where(F.col("verdict").isin(f"={ALLOW}", f"={BLOCK}") & ~F.exists("antecedent", lambda p: p.startswith("=")))
        .select(F.array_sort("antecedent").alias("needs"), F.substring("verdict", 2, 5).alias("verdict"), "confidence", "support")
    )
    shorter = rules.select(F.col("needs").alias("fewer"), "verdict", F.col("confidence").alias("known"))
    weaker = (
        rules.select("needs", "verdict", "confidence", F.explode("needs").alias("part"))
        .withColumn("fewer", F.filter("needs", lambda p: p != F.col("part")))
        .join(shorter, ["fewer", "verdict"])
        .where("known >= confidence")
        .select("needs", "verdict")
    )
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("filed"), "freq")
    rarest = (
        rules.select("needs", F.explode("needs").alias("filed"))
        .distinct()
        .join(counts, "filed")
        .groupBy("needs")
        .agg(F.min(F.struct("freq", "filed")).getField("filed").alias("filed"))
    )
    return stored(rules.join(weaker, ["needs", "verdict"], "left_anti").join(rarest, "needs"))


def judge_urls(df: DataFrame, rules: tuple[ListRule, ...] = RULES, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    ``rule`` is the longest rule of the list that fits, else null. Without one, the most
    confident learned rule decides, of equals the one with more parts, then more support,
    then the one that blocks. A url that no rule fits gets ``otherwise``; so does a null url.
    """
    host, path = host_and_path(url)
    split = df.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    listed = split.withColumns({"rule": list_rule(rules, "rule"), "listed": list_rule(rules, "verdict")})
    index = learn_rules(listed.where("listed is not null").select(url_parts(url).alias("parts"), F.col("listed").alias("verdict")))
    open_urls = listed.where(F.col("rule").isNull() & F.col(url).isNotNull()).select(url, "host", "path").distinct()
    best = F.max(F.struct("confidence", F.size("needs").alias("parts"), "support", "verdict")).getField("verdict")
    learned = (
        open_urls.select(url, url_parts(url).alias("parts"))
        .withColumn("filed", F.explode("parts"))
        .join(index, "filed")
        .where(F.size(F.array_except("needs", "parts")) == 0)
        .groupBy(url)
        .agg(best.alias("learned"))
    )
    return listed.join(learned, url, "left").withColumn("verdict", F.coalesce("listed", "learned", F.lit(otherwise))).drop("listed", "learned")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decision on the url of each of the ``pages``."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
