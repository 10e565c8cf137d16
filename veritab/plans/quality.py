"""Data-quality reports on the raw tables beyond the declared suites.

Each report is one or two aggregations with partial (map-side) aggregation, so
a hot key, such as the filing that holds a tenth of all numbers, is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.functions.dates import date_from_yyyymmdd, quarter_label
from veritab.functions.values import row_hash
from veritab.operators.checks import Check, CheckLevel
from veritab.operators.metrics import quote_name
from veritab.operators.profile import QUANTILE_ACCURACY
from veritab.operators.verify import verify
from veritab.plans.facts import KEY_TAGS
from veritab.plans.jobs import profile_datasets, quarantine_split
from veritab.plans.profiles import suggestions, union_all
from veritab.plans import suites as suites_sql
from veritab.plans.suites import numbers_suite, submissions_suite
from veritab.plans.tables import DATASETS, PROFILED_TABLES, read_table
from veritab.sources.catalog import fresh_folder, replace_table
from veritab.sources.delimited import read_csv, write_csv, write_csv_single_file

FACT_KEY = ("adsh", "tag", "version", "ddate", "qtrs", "uom", "coreg")


def row_copies(df: DataFrame) -> DataFrame:
    """How often each distinct row of ``df`` occurs (all columns, NULL equal to NULL), with two hashes in its place.

    The hashes are dealt out before they are counted, in as many parts as the session
    sets for shuffles, so that no task holds more than its share of them.
    """
    whole = [F.col(quote_name(c)) for c in df.columns]
    hashes = df.select(row_hash(whole).alias("hash0"), row_hash(whole, 1).alias("hash1"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hashes.repartition(parts, "hash0").groupBy("hash0", "hash1").agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Row count, distinct rows (all columns, NULL equal to NULL) and exact repeats."""
    return row_copies(df).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))


def duplicate_fact_keys(num: DataFrame) -> DataFrame:
    """Fact keys held by two or more rows, and whether those rows disagree on the amount.

    Grouping treats NULL key parts as equal. A key's distinct amounts are
    counted in a second aggregation over (key, value) pairs, so one very
    frequent key never gathers its rows in one place.
    """
    per_value = num.groupBy(*FACT_KEY, "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy(*FACT_KEY).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("value").alias("n_values"),
    )
    return per_key.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_values") > 1)


# A reported fact of a registrant: concept, taxonomy, period, duration, unit and co-registrant.
RESTATEMENT_KEY = ("tag", "version", "ddate", "qtrs", "uom", "coreg")


def restated_facts(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Facts of one registrant reported by two or more filings with two or more distinct amounts.

    Numbers are first reduced to distinct (filing, fact, amount) rows, then
    joined to the registrant of each filing, and counted per (registrant,
    fact). NULL key parts group together; NULL amounts are not amounts.
    """
    filings = sub.select("adsh", "cik").distinct()
    reported = num.select("adsh", *RESTATEMENT_KEY, "value").distinct()
    by_registrant = reported.join(filings, "adsh")
    counted = by_registrant.groupBy("cik", *RESTATEMENT_KEY).agg(
        F.count_distinct("adsh").alias("n_filings"),
        F.count_distinct("value").alias("n_values"),
    )
    return counted.where((F.col("n_filings") >= 2) & (F.col("n_values") >= 2))


def restated_facts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_facts(read_table(spark, tables_dir, "sub"), read_table(spark, tables_dir, "num"))


def tag_case_conflicts(num: DataFrame, tag: DataFrame) -> DataFrame:
    """Number tags that match catalog tags only when letter case is ignored."""
    used = num.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
    catalog = tag.select("tag").where(F.col("tag").isNotNull()).distinct()
    exact_known = used.join(catalog, "tag", "left_anti")
    by_case = catalog.select(F.lower("tag").alias("folded"), F.col("tag").alias("catalog_tag"))
    matched = exact_known.withColumn("folded", F.lower("tag")).join(by_case, "folded", "inner")
    return matched.groupBy(F.col("tag").alias("num_tag"), "n_rows").agg(
        F.array_sort(F.collect_set("catalog_tag")).alias("catalog_tags")
    ).select("num_tag", "catalog_tags", "n_rows")


def undefined_tags(num: DataFrame, tag: DataFrame) -> DataFrame:
    """(tag, version) pairs used in numbers and defined nowhere in the catalog."""
    used = (
        num.where(F.col("tag").isNotNull() & F.col("version").isNotNull())
        .groupBy("tag", "version", "adsh")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("tag", "version")
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_filings"))
    )
    defined = tag.select("tag", "version").distinct()
    return used.join(defined, ["tag", "version"], "left_anti")


def tag_usage_approx(num: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct filings per tag, for ranking tags over a very large table."""
    return (
        num.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.greatest(F.approx_count_distinct("adsh", rsd), F.lit(1)).alias("approx_filings"))
    )


def key_tag_value_quantiles(num: DataFrame, tags=KEY_TAGS) -> DataFrame:
    """Approximate median and 90th percentile of the amounts of each key tag."""
    value = F.col("value")
    stats = (
        num.where(F.col("tag").isin(*tags) & value.isNotNull())
        .groupBy("tag")
        .agg(
            F.count(value).alias("n_values"),
            F.percentile_approx(value, [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return stats.select("tag", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def completeness_by_quarter(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Completeness of every number column per calendar quarter of the filing date.

    Filings are reduced to one quarter per accession number before the join
    (repeated filing rows are copies), and numbers are counted per filing
    first, so the join sees one row per filing instead of one per number.
    """
    quarters = sub.select("adsh", quarter_label(F.col("filed")).alias("filed_quarter")).distinct()
    cols = num.columns
    per_filing = num.groupBy("adsh").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(quote_name(c))).alias(f"p{i}") for i, c in enumerate(cols)],
    )
    joined = per_filing.join(quarters, "adsh", "left")
    per_quarter = joined.groupBy("filed_quarter").agg(
        F.sum("n_rows").alias("n_rows"), *[F.sum(f"p{i}").alias(f"p{i}") for i in range(len(cols))]
    )
    entries = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("n_present")) for i, c in enumerate(cols)])
    )
    return per_quarter.select("filed_quarter", "n_rows", entries).select(
        "filed_quarter",
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_present").cast("long").alias("n_present"),
        (F.col("n_present") / F.col("n_rows")).alias("completeness"),
    )


MICROS_PER_DAY = 86_400_000_000


def filing_timeliness(sub: DataFrame) -> DataFrame:
    """Per form type: filings, days from balance-sheet date to filing, and late acceptances.

    Repeated filing rows are copies, so filings are counted once per
    accession number. ``mean_days_to_file`` and ``max_days_to_file`` use the
    filings whose ``period`` and ``filed`` are both valid ``yyyyMMdd`` dates;
    ``n_accepted_late`` counts filings accepted more than one calendar day
    (UTC) after their filing date.
    """
    filings = sub.select("adsh", "form", "period", "filed", "accepted").distinct()
    filed = date_from_yyyymmdd(F.col("filed"))
    days_to_file = F.datediff(filed, date_from_yyyymmdd(F.col("period")))
    accepted_day = F.floor(F.unix_micros(F.col("accepted")) / F.lit(MICROS_PER_DAY))
    late = (accepted_day - F.unix_date(filed)) > 1
    return filings.groupBy("form").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count(days_to_file).alias("n_dated"),
        F.avg(days_to_file).alias("mean_days_to_file"),
        F.max(days_to_file).alias("max_days_to_file"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_accepted_late"),
    )


def filing_timeliness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filing_timeliness(read_table(spark, tables_dir, "sub"))


def check_from_suggestions(rows) -> Check:
    """A check holding every suggested constraint (rows of ``suggestions``)."""
    check = Check(CheckLevel.ERROR, "Suggested constraints")
    for r in rows:
        col, rule = r["column_name"], r["rule"]
        if rule == "complete":
            check = check.is_complete(col)
        elif rule == "completeness_bound":
            check = check.has_completeness(col, lambda share, b=r["bound"]: share >= b)
        elif rule == "type":
            check = check.has_data_type(col, r["suggested_type"])
        elif rule == "value_range":
            check = check.is_contained_in(col, r["allowed_values"])
        elif rule == "fractional_range":
            check = check.is_contained_in(col, r["allowed_values"], lambda share, b=r["bound"]: share >= b)
        elif rule == "non_negative":
            check = check.is_non_negative(col)
        else:
            raise ValueError(f"unknown rule {rule}")
    return check


def suggest_then_verify(df: DataFrame) -> list[tuple[str, str, str]]:
    """Suggest constraints for ``df`` and verify them all on ``df`` in one scan.

    Returns ``(column_name, rule, constraint_status)`` per suggestion. The
    suggestions are collected to build the check: at most six per column,
    each with at most the histogram limit of values.
    """
    rows = suggestions(df).collect()
    if not rows:
        return []
    result = verify(df, check_from_suggestions(rows))
    return [(r["column_name"], r["rule"], row[4]) for r, row in zip(rows, result.rows)]


# Table-level entry points.


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all(
        [
            duplicate_rows(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*")
            for t in ("sub", "num", "tag", "pre", "sic")
        ]
    )


def duplicate_fact_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_fact_keys(read_table(spark, tables_dir, "num"))


def tag_case_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_case_conflicts(read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "tag"))


def undefined_tags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undefined_tags(read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "tag"))


def tag_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_usage_approx(read_table(spark, tables_dir, "num"))


def key_tag_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_tag_value_quantiles(read_table(spark, tables_dir, "num"))


def completeness_by_quarter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness_by_quarter(read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "sub"))


def suggest_then_verify_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every suggestion for the four datasets, checked on the data it came from."""
    out = []
    for table in PROFILED_TABLES:
        dataset = DATASETS[table]
        for column, rule, status in suggest_then_verify(read_table(spark, tables_dir, table)):
            out.append((dataset, column, rule, status))
    return spark.createDataFrame(out, "dataset string, column_name string, rule string, constraint_status string")


def quarantine_report(spark: SparkSession, tables_dir: str, table: str, check: Check, columns, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined rows of a table; return the quarantined ``columns``."""
    out_dir = out_dir or fresh_folder(spark, f"quarantine-{table}")
    _, held = quarantine_split(read_table(spark, tables_dir, table), check, out_dir)
    return held.select(*columns, "failed")


def quarantined_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quarantine_report(spark, tables_dir, "sub", submissions_suite(), ("adsh", "cik"), out_dir)


def quarantined_numbers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quarantine_report(
        spark, tables_dir, "num", numbers_suite(), ("adsh", "tag", "version", "ddate", "qtrs", "uom", "value"), out_dir
    )


def export_tags_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the concept catalog as headerless CSV part files; return them read back."""
    tag = read_table(spark, tables_dir, "tag")
    out_dir = out_dir or fresh_folder(spark, "tag-csv")
    write_csv(tag, out_dir, header=False)
    return read_csv(spark, out_dir, tag.schema)


def export_filings_single_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the filings as one headed CSV file; return it read back with the filings' schema."""
    sub = read_table(spark, tables_dir, "sub")
    out_dir = out_dir or fresh_folder(spark, "sub-csv")
    write_csv_single_file(sub, out_dir, header=True)
    return read_csv(spark, out_dir, sub.schema, header=True)


def publish_presentation_table(spark: SparkSession, tables_dir: str, name: str = "presentation_lines", path: str | None = None) -> DataFrame:
    """Create or replace the external table of presentation lines; return it read by name."""
    pre = read_table(spark, tables_dir, "pre")
    replace_table(pre, name, path or fresh_folder(spark, name))
    return spark.table(name)


def profile_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Profile the four datasets in one run, each under ``<dataset>/profile/<run_id>``."""
    tables = {DATASETS[t]: read_table(spark, tables_dir, t) for t in PROFILED_TABLES}
    return profile_datasets(tables, out_root or fresh_folder(spark, "profiles"), run_id)


# Reference SQL (DuckDB dialect, over views named after the tables).

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t}) AS d) AS n_distinct, "
    f"CAST(count(*) AS BIGINT) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t}) AS d) AS n_repeats FROM {t}"
    for t in ("sub", "num", "tag", "pre", "sic")
)

DUPLICATE_FACT_KEYS_SQL = """
SELECT adsh, tag, version, ddate, qtrs, uom, coreg, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT value) AS BIGINT) AS n_values, count(DISTINCT value) > 1 AS conflicting
FROM num GROUP BY adsh, tag, version, ddate, qtrs, uom, coreg HAVING count(*) >= 2
"""

TAG_CASE_CONFLICTS_SQL = """
WITH used AS (SELECT tag, count(*) AS n_rows FROM num WHERE tag IS NOT NULL GROUP BY tag),
catalog AS (SELECT DISTINCT tag FROM tag WHERE tag IS NOT NULL)
SELECT u.tag AS num_tag, list_sort(list_distinct(list(c.tag))) AS catalog_tags, CAST(u.n_rows AS BIGINT) AS n_rows
FROM used u JOIN catalog c ON lower(u.tag) = lower(c.tag)
WHERE u.tag NOT IN (SELECT tag FROM catalog)
GROUP BY u.tag, u.n_rows
"""

UNDEFINED_TAGS_SQL = """
SELECT n.tag, n.version, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT n.adsh) AS BIGINT) AS n_filings
FROM num n
WHERE n.tag IS NOT NULL AND n.version IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tag t WHERE t.tag = n.tag AND t.version = n.version)
GROUP BY n.tag, n.version
"""


def _completeness_by_quarter_sql() -> str:
    from veritab.plans.suites import FILED_QUARTER_SQL
    from veritab.plans.tables import NUM_SCHEMA

    quarters = f"(SELECT DISTINCT adsh, {FILED_QUARTER_SQL} AS filed_quarter FROM sub)"
    parts = [
        f"SELECT q.filed_quarter, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f'CAST(count(n."{c}") AS BIGINT) AS n_present, count(n."{c}") / count(*) AS completeness '
        f"FROM num n LEFT JOIN {quarters} AS q ON n.adsh = q.adsh GROUP BY q.filed_quarter"
        for c in NUM_SCHEMA.fieldNames()
    ]
    return "\nUNION ALL\n".join(parts)


COMPLETENESS_BY_QUARTER_SQL = _completeness_by_quarter_sql()
QUARANTINED_SUBMISSIONS_SQL = suites_sql.QUARANTINED_SUBMISSIONS_SQL
QUARANTINED_NUMBERS_SQL = suites_sql.QUARANTINED_NUMBERS_SQL


def _date_sql(column: str) -> str:
    return (
        f"CASE WHEN length(CAST({column} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({column} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


FILING_TIMELINESS_SQL = f"""
WITH filings AS (SELECT DISTINCT adsh, form, period, filed, accepted FROM sub),
dated AS (
  SELECT form, {_date_sql("filed")} - {_date_sql("period")} AS days_to_file,
         floor(epoch_us(accepted) / {MICROS_PER_DAY}) - ({_date_sql("filed")} - DATE '1970-01-01') > 1 AS late
  FROM filings)
SELECT form, CAST(count(*) AS BIGINT) AS n_filings, CAST(count(days_to_file) AS BIGINT) AS n_dated,
       avg(days_to_file) AS mean_days_to_file, max(days_to_file) AS max_days_to_file,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_accepted_late
FROM dated GROUP BY form
"""

RESTATED_FACTS_SQL = """
WITH filings AS (SELECT DISTINCT adsh, cik FROM sub),
reported AS (SELECT DISTINCT n.adsh, f.cik, n.tag, n.version, n.ddate, n.qtrs, n.uom, n.coreg, n.value
             FROM num n JOIN filings f ON n.adsh = f.adsh)
SELECT cik, tag, version, ddate, qtrs, uom, coreg,
       CAST(count(DISTINCT adsh) AS BIGINT) AS n_filings, CAST(count(DISTINCT value) AS BIGINT) AS n_values
FROM reported GROUP BY cik, tag, version, ddate, qtrs, uom, coreg
HAVING count(DISTINCT adsh) >= 2 AND count(DISTINCT value) >= 2
"""
