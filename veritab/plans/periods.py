"""Reported amounts across periods: each beside its prior one, and a registrant's key figures side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.plans.current import latest_amounts, reported_amounts
from veritab.plans.tables import read_tables

# Columns of the panel: tag, duration in quarters and unit.
KEY_FIGURES = {
    "assets": ("Assets", 0, "USD"),
    "liabilities": ("Liabilities", 0, "USD"),
    "gross_profit": ("GrossProfit", 4, "USD"),
    "eps": ("EarningsPerShareBasic", 4, "USD/shares"),
}

_AMOUNTS_SQL = """
WITH amounts AS (
    SELECT adsh, cik, filed, tag, coreg, ddate, qtrs, uom, min(value) AS low, max(value) AS high
    FROM num JOIN (SELECT DISTINCT adsh, cik, filed FROM sub) USING (adsh)
    WHERE tag IS NOT NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL)"""

# Each amount with the latest earlier period known on its filing date, by comparing all amounts of an item.
PRIOR_PERIOD_SQL = f"""{_AMOUNTS_SQL}
SELECT a.adsh, a.cik, a.tag, a.coreg, a.ddate, a.qtrs, a.uom, a.low AS value,
       b.ddate AS prior_ddate, b.low AS prior_value, b.adsh AS prior_adsh
FROM (FROM amounts WHERE low = high) a LEFT JOIN (FROM amounts WHERE low = high) b
  ON a.cik = b.cik AND a.tag = b.tag AND a.coreg IS NOT DISTINCT FROM b.coreg AND a.qtrs = b.qtrs AND a.uom = b.uom
 AND b.ddate < a.ddate AND b.filed <= a.filed
QUALIFY row_number() OVER (PARTITION BY a.adsh, a.tag, a.coreg, a.ddate, a.qtrs, a.uom
                           ORDER BY b.ddate DESC NULLS LAST, b.filed DESC, b.adsh DESC) = 1
"""

# Key figures of each registrant and date, with its industry and its rank there.
KEY_FIGURES_SQL = f"""{_AMOUNTS_SQL},
latest AS (
    SELECT * FROM amounts WHERE coreg IS NULL
    QUALIFY row_number() OVER (PARTITION BY cik, tag, ddate, qtrs, uom ORDER BY filed DESC, adsh DESC) = 1),
wide AS (
    SELECT cik, ddate, {", ".join(f"max(low) FILTER (tag = '{t}' AND qtrs = {q} AND uom = '{u}') AS {name}" for name, (t, q, u) in KEY_FIGURES.items())}
    FROM latest WHERE low = high GROUP BY cik, ddate
    HAVING coalesce(assets, liabilities, gross_profit, eps) IS NOT NULL),
filers AS (
    SELECT DISTINCT cik, name, sic, filed, adsh FROM sub
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filed DESC, adsh DESC) = 1)
SELECT cik, ddate, name, sic_code, industry_title, assets, liabilities, gross_profit, eps,
       CASE WHEN sic_code IS NOT NULL AND assets IS NOT NULL THEN count(assets) OVER (PARTITION BY sic_code, ddate) END AS n_peers,
       CASE WHEN sic_code IS NOT NULL AND assets IS NOT NULL
            THEN rank() OVER (PARTITION BY sic_code, ddate ORDER BY assets DESC NULLS LAST) END AS assets_rank
FROM wide JOIN filers USING (cik) LEFT JOIN (SELECT DISTINCT sic_code, industry_title FROM sic) ON sic = sic_code
"""


def facts_with_prior_period(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every reported amount beside that of the latest earlier period, as it was known on the filing date.

    For each item, the day on which each period was first reported tells which periods a
    filing could know; those dates are few, whatever the number of filings. The amount
    then known for the chosen period is the last one up to that day. A filing that gives
    several amounts for one item and period has none there.
    """
    item = ["cik", "tag", "coreg", "qtrs", "uom"]
    # All amounts of an item meet once; every step below keeps them together.
    amounts = reported_amounts(num, sub).where("low = high").repartition(*item)
    dated = amounts.withColumn("since", F.min("filed").over(Window.partitionBy(*item, "ddate")))
    periods = F.collect_set(F.struct("ddate", "since")).over(Window.partitionBy(*item))
    earlier = F.filter("periods", lambda p: (p["ddate"] < F.col("ddate")) & (p["since"] <= F.col("filed")))
    latest = F.array_max(F.transform(earlier, lambda p: p["ddate"])).alias("prior_ddate")
    rows = dated.withColumn("periods", periods).select(*item, "adsh", "filed", "ddate", F.col("low").alias("value"), latest)
    # Each amount is an answer for its own period and asks for the prior one; both meet in the order of filing.
    own = F.struct("filed", "adsh", "value")
    answer = F.struct(F.col("ddate").alias("about"), own.alias("known"))
    question = F.struct(F.col("prior_ddate").alias("about"), F.when(F.lit(False), own).alias("known"))
    both = rows.select("*", F.inline(F.array(answer, question)))
    until = Window.partitionBy(*item, "about").orderBy("filed").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("prior", F.max("known").over(until)).where("known is null")
    return found.select(
        "adsh", "cik", "tag", "coreg", "ddate", "qtrs", "uom", "value", "prior_ddate", F.col("prior.value").alias("prior_value"), F.col("prior.adsh").alias("prior_adsh")
    )


def key_figures_panel(num: DataFrame, sub: DataFrame, sic: DataFrame) -> DataFrame:
    """Each registrant's key figures per balance-sheet date, with its industry and its rank by assets there.

    Amounts are the last reported ones. Name and industry are those of the registrant's
    latest filing.
    """
    wanted = num.where(F.col("tag").isin(*{tag for tag, _, _ in KEY_FIGURES.values()}) & F.col("coreg").isNull())
    facts = latest_amounts(reported_amounts(wanted, sub)).where("value is not null")
    figures = [
        F.max(F.when((F.col("tag") == tag) & (F.col("qtrs") == qtrs) & (F.col("uom") == uom), F.col("value"))).alias(name)
        for name, (tag, qtrs, uom) in KEY_FIGURES.items()
    ]
    wide = facts.groupBy("cik", "ddate").agg(*figures).where(F.coalesce(*KEY_FIGURES).isNotNull())
    latest = sub.groupBy("cik").agg(F.max(F.struct("filed", "adsh", "name", "sic")).alias("latest"))
    industries = sic.select("sic_code", "industry_title").distinct()
    named = wide.join(latest, "cik").join(industries, F.col("latest.sic") == F.col("sic_code"), "left")
    peers = Window.partitionBy("sic_code", "ddate")
    ranked = F.col("sic_code").isNotNull() & F.col("assets").isNotNull()
    return named.select(
        "cik",
        "ddate",
        "latest.name",
        "sic_code",
        "industry_title",
        *KEY_FIGURES,
        F.when(ranked, F.count("assets").over(peers)).alias("n_peers"),
        F.when(ranked, F.rank().over(peers.orderBy(F.desc_nulls_last("assets"))).cast("long")).alias("assets_rank"),
    )


def facts_with_prior_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_with_prior_period(*read_tables(spark, tables_dir, "num", "sub"))


def key_figures_panel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_figures_panel(*read_tables(spark, tables_dir, "num", "sub", "sic"))
