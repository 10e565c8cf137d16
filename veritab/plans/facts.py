"""Curation of key financial facts and the reports that account for them.

``curate_facts`` answers the central question of the curated zone: for every
filing, which of its reported numbers are one of the key concepts, with the
filer's name and industry. The other functions explain what curation keeps and
drops (orphans, unknown industries, case variants) and summarise the result.

Shape of the work at scale: ``num`` is the large, skewed table (one filing holds
about a tenth of its rows); ``sub`` is large but has about one row per filing;
``sic`` is a small lookup, which Spark broadcasts while it is below its size threshold.
Whenever a report only needs counts, ``num`` is aggregated per filing *before*
it meets ``sub``, so the join sees one row per filing and key instead of one per
fact, and a hot filing collapses in the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.plans.tables import read_tables

# The concepts published in the curated table, matched exactly (case-sensitive).
KEY_TAGS = ("Assets", "Liabilities", "GrossProfit", "EarningsPerShareBasic")

FACT_COLUMNS = ("adsh", "tag", "version", "ddate", "qtrs", "uom", "value")
CURATED_COLUMNS = ("sic_code", "industry_title", "name") + FACT_COLUMNS


def with_industry(sub: DataFrame, sic: DataFrame) -> DataFrame:
    """Every filing with ``sic_code`` and ``industry_title`` of its industry code.

    A left join: a NULL or unknown code keeps the filing with NULL industry.
    ``sic_code`` is unique in the lookup, so no filing is multiplied.
    """
    lookup = sic.select("sic_code", "industry_title")
    return sub.join(lookup, sub["sic"] == lookup["sic_code"], "left")


def curate_facts(sub: DataFrame, num: DataFrame, sic: DataFrame, tags=KEY_TAGS) -> DataFrame:
    """Facts with one of ``tags``, joined to their filing and industry.

    The tag filter reaches the ``num`` scan as a pushed-down ``In`` predicate.
    Filings without a wanted fact and facts without a filing are dropped (an
    inner join on ``adsh``); repeated rows on either side all survive. An inner
    join lets adaptive execution split a filing that holds much of the facts.
    """
    facts = num.where(F.col("tag").isin(*tags)).select(*FACT_COLUMNS)
    filings = with_industry(sub.select("adsh", "name", "sic"), sic)
    return filings.join(facts, "adsh", "inner").select(*CURATED_COLUMNS)


# Per reviewing office, its filings and those that report a balance-sheet total.
OFFICE_COVERAGE_SQL = """
WITH filings AS (SELECT DISTINCT adsh, sic FROM sub),
balances AS (SELECT DISTINCT adsh FROM num WHERE tag = 'Assets' AND value IS NOT NULL)
SELECT coalesce(sic.office, 'unassigned') AS office,
       count(*) AS n_filings,
       count(balances.adsh) AS n_with_assets
FROM filings
LEFT JOIN sic ON filings.sic = sic.sic_code
LEFT JOIN balances ON filings.adsh = balances.adsh
GROUP BY coalesce(sic.office, 'unassigned')
"""


def office_coverage(spark: SparkSession, sub: DataFrame, num: DataFrame, sic: DataFrame) -> DataFrame:
    """Filings of each reviewing office, and how many of them report total assets.

    Offices use it to find filers whose balance sheet is missing. The tables are
    registered as temporary views, so analysts can go on with their own SQL.
    """
    for name, df in (("sub", sub), ("num", num), ("sic", sic)):
        df.createOrReplaceTempView(name)
    return spark.sql(OFFICE_COVERAGE_SQL)


def key_fact_rows(num: DataFrame, tags=KEY_TAGS) -> DataFrame:
    """Numbers whose tag is exactly one of ``tags`` (case-sensitive; NULL never matches)."""
    return num.where(F.col("tag").isin(*tags))


def filings_with_industry(sub: DataFrame, sic: DataFrame) -> DataFrame:
    return with_industry(sub.select("adsh", "cik", "name", "sic"), sic).select(
        "adsh", "cik", "name", "sic", "sic_code", "industry_title"
    )


def filing_facts_left(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Each filing with all its numbers; a filing without numbers appears once with NULL facts.

    Written as an inner join plus the filings that have no number (an anti
    join against the distinct filing keys of ``num``): adaptive execution can
    split an inner join on the side of the numbers, where one filing may hold
    a large share, but not a left join.
    """
    fact_cols = [c for c in FACT_COLUMNS if c != "adsh"]
    filings = sub.select("adsh", "name")
    matched = filings.join(num.select(*FACT_COLUMNS), "adsh", "inner")
    reported = num.select("adsh").distinct()
    unmatched = filings.join(reported, "adsh", "left_anti").select(
        "adsh", "name", *[F.lit(None).cast(num.schema[c].dataType).alias(c) for c in fact_cols]
    )
    return matched.select("adsh", "name", *fact_cols).unionByName(unmatched)


RECONCILIATION_OUTCOMES = ("tag_null", "orphan", "kept", "case_variant", "other_tag")


def curated_facts_reconciliation(sub: DataFrame, num: DataFrame, tags=KEY_TAGS) -> DataFrame:
    """Count every ``num`` row by what curation does with it.

    Outcomes, first match wins: ``tag_null``, ``orphan`` (no filing),
    ``kept``, ``case_variant`` (a key tag in other letter case),
    ``other_tag``. All five outcomes are always present.
    """
    tag = F.col("tag")
    lowered = [t.lower() for t in tags]
    tag_class = (
        F.when(tag.isNull(), F.lit("tag_null"))
        .when(tag.isin(*tags), F.lit("kept"))
        .when(F.lower(tag).isin(*lowered), F.lit("case_variant"))
        .otherwise(F.lit("other_tag"))
    )
    per_filing = num.select("adsh", tag_class.alias("tag_class")).groupBy("adsh", "tag_class").count()
    filings = sub.select("adsh").distinct().withColumn("has_filing", F.lit(True))
    outcome = (
        F.when(F.col("tag_class") == "tag_null", F.lit("tag_null"))
        .when(F.col("has_filing").isNull(), F.lit("orphan"))
        .otherwise(F.col("tag_class"))
    )
    counts = (
        per_filing.join(filings, "adsh", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_rows"))
    )
    spark = num.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in RECONCILIATION_OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def industry_fact_summary(sub: DataFrame, num: DataFrame, sic: DataFrame, tags=KEY_TAGS) -> DataFrame:
    """Curated facts counted and summed per industry and tag.

    Equal to grouping the rows of ``curate_facts``, but ``num`` is first reduced
    to one row per (filing, tag) and ``sub`` to one row per (filing, code) with
    its number of copies ``k``; a fact repeated through ``k`` filing copies
    counts ``k`` times, exactly as in the curated rows.
    """
    value = F.col("value")
    facts = (
        num.where(F.col("tag").isin(*tags))
        .groupBy("adsh", "tag")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("values"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            F.sum(value).alias("total"),
        )
    )
    copies = sub.groupBy("adsh", "sic").agg(F.count(F.lit(1)).alias("k"))
    joined = with_industry(copies.join(facts, "adsh", "inner"), sic)
    k = F.col("k")
    return joined.groupBy("sic_code", "industry_title", "tag").agg(
        F.sum(F.col("rows") * k).cast("long").alias("n_rows"),
        F.count_distinct("adsh").alias("n_filings"),
        F.sum(F.col("values") * k).cast("long").alias("n_values"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        F.sum(F.col("total") * k).alias("sum_value"),
    )


def orphan_numbers(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Filing keys of ``num`` with no ``sub`` row, and how many numbers each has."""
    return _rows_without_filing(sub, num)


def _rows_without_filing(sub: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows per filing key that ``sub`` lacks; known filings are left out first, so that only the others are held while counting."""
    unknown = rows.select("adsh").join(sub.select("adsh"), "adsh", "left_anti")
    return unknown.groupBy("adsh").agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_presentation_lines(sub: DataFrame, pre: DataFrame) -> DataFrame:
    """Filing keys of ``pre`` with no ``sub`` row, and how many presentation lines each has."""
    return _rows_without_filing(sub, pre)


def resent_filings(sub: DataFrame) -> DataFrame:
    """Accession numbers present more than once in ``sub`` (re-sent files), with their copy count.

    Curated facts multiply by this count, since every copy joins its numbers.
    """
    return sub.groupBy("adsh").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def unknown_industry_filings(sub: DataFrame, sic: DataFrame) -> DataFrame:
    """Industry codes used by filings but missing from the lookup."""
    used = (
        sub.where(F.col("sic").isNotNull())
        .groupBy("sic")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("adsh").alias("n_filings"))
    )
    return used.join(sic.select(F.col("sic_code").alias("sic")), "sic", "left_anti")


# Table-level entry points: read the stored tables under ``tables_dir``.


def curated_facts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num, sic = read_tables(spark, tables_dir, "sub", "num", "sic")
    return curate_facts(sub, num, sic)


def office_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num, sic = read_tables(spark, tables_dir, "sub", "num", "sic")
    return office_coverage(spark, sub, num, sic)


def key_fact_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_fact_rows(read_tables(spark, tables_dir, "num")[0])


def filings_with_industry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, sic = read_tables(spark, tables_dir, "sub", "sic")
    return filings_with_industry(sub, sic)


def filing_facts_left_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num = read_tables(spark, tables_dir, "sub", "num")
    return filing_facts_left(sub, num)


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num = read_tables(spark, tables_dir, "sub", "num")
    return curated_facts_reconciliation(sub, num)


def industry_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num, sic = read_tables(spark, tables_dir, "sub", "num", "sic")
    return industry_fact_summary(sub, num, sic)


def orphan_numbers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num = read_tables(spark, tables_dir, "sub", "num")
    return orphan_numbers(sub, num)


def orphan_presentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, pre = read_tables(spark, tables_dir, "sub", "pre")
    return orphan_presentation_lines(sub, pre)


def resent_filings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_filings(read_tables(spark, tables_dir, "sub")[0])


def unknown_industry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, sic = read_tables(spark, tables_dir, "sub", "sic")
    return unknown_industry_filings(sub, sic)


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# each report returns; the tests compare the DataFrames above with it.

CURATED_FACTS_SQL = """
SELECT sic.sic_code, sic.industry_title, sub.name, num.adsh, num.tag, num.version,
       num.ddate, num.qtrs, num.uom, num.value
FROM sub LEFT JOIN sic ON sic.sic_code = sub.sic
JOIN num ON sub.adsh = num.adsh
WHERE num.tag IN ('Assets', 'Liabilities', 'GrossProfit', 'EarningsPerShareBasic')
"""

FILINGS_WITH_INDUSTRY_SQL = """
SELECT sub.adsh, sub.cik, sub.name, sub.sic, sic.sic_code, sic.industry_title
FROM sub LEFT JOIN sic ON sic.sic_code = sub.sic
"""

FILING_FACTS_LEFT_SQL = """
SELECT sub.adsh, sub.name, num.tag, num.version, num.ddate, num.qtrs, num.uom, num.value
FROM sub LEFT JOIN num ON sub.adsh = num.adsh
"""

RECONCILIATION_SQL = """
WITH filings AS (SELECT DISTINCT adsh FROM sub),
classified AS (
  SELECT CASE
           WHEN num.tag IS NULL THEN 'tag_null'
           WHEN filings.adsh IS NULL THEN 'orphan'
           WHEN num.tag IN ('Assets', 'Liabilities', 'GrossProfit', 'EarningsPerShareBasic') THEN 'kept'
           WHEN lower(num.tag) IN ('assets', 'liabilities', 'grossprofit', 'earningspersharebasic') THEN 'case_variant'
           ELSE 'other_tag' END AS outcome
  FROM num LEFT JOIN filings ON num.adsh = filings.adsh),
outcomes(outcome) AS (VALUES ('tag_null'), ('orphan'), ('kept'), ('case_variant'), ('other_tag'))
SELECT o.outcome, CAST(count(c.outcome) AS BIGINT) AS n_rows
FROM outcomes o LEFT JOIN classified c ON o.outcome = c.outcome
GROUP BY o.outcome
"""

INDUSTRY_FACT_SUMMARY_SQL = """
WITH facts AS (""" + CURATED_FACTS_SQL + """)
SELECT sic_code, industry_title, tag,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT adsh) AS BIGINT) AS n_filings,
       CAST(count(value) AS BIGINT) AS n_values,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value
FROM facts GROUP BY sic_code, industry_title, tag
"""

ORPHAN_NUMBERS_SQL = """
SELECT adsh, CAST(count(*) AS BIGINT) AS n_rows FROM num
WHERE adsh NOT IN (SELECT adsh FROM sub)
GROUP BY adsh
"""

UNKNOWN_INDUSTRY_SQL = """
SELECT sic, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT adsh) AS BIGINT) AS n_filings
FROM sub
WHERE sic IS NOT NULL AND sic NOT IN (SELECT sic_code FROM sic)
GROUP BY sic
"""

ORPHAN_PRESENTATION_SQL = """
SELECT adsh, CAST(count(*) AS BIGINT) AS n_rows FROM pre
WHERE adsh NOT IN (SELECT adsh FROM sub)
GROUP BY adsh
"""

RESENT_FILINGS_SQL = """
SELECT adsh, CAST(count(*) AS BIGINT) AS n_copies FROM sub GROUP BY adsh HAVING count(*) > 1
"""

KEY_FACT_ROWS_SQL = """
SELECT * FROM num WHERE tag IN ('Assets', 'Liabilities', 'GrossProfit', 'EarningsPerShareBasic')
"""
