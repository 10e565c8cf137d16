"""How suggested constraints hold on rows that they were not learned from.

For every year, constraints are suggested from all earlier years and tested on that year.
No year is scanned for it: counts per year and column, and per value of columns with few
values, add up to what the rules need and also tell how many rows of a year pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from veritab.functions.dates import date_from_yyyymmdd
from veritab.functions.values import (
    BOOLEAN,
    FRACTIONAL,
    INTEGRAL,
    UNKNOWN,
    detected_type,
    is_numeric_type,
    is_string_type,
)
from veritab.operators.metrics import quote_name
from veritab.operators.profile import text_class_code, type_kind
from veritab.operators.suggest import DEFAULT_RULES, Rules, all_suggestions
from veritab.plans.tables import read_table

# Counts of the value classes of text, with the codes that ``text_class_code`` gives them.
CLASSES = {"n_integral": 1, "n_fractional": 2, "n_boolean": 3, "n_string": 4}
SUMS = ("n_rows", "n_present", *CLASSES)


def _entry(field: StructField) -> Column:
    value = F.col(quote_name(field.name))
    return F.struct(
        F.lit(field.name).alias("column"),
        F.lit(type_kind(field.dataType)).alias("data_type"),
        value.isNotNull().alias("present"),
        (value if is_numeric_type(field.dataType) else F.lit(None)).cast("double").alias("amount"),
        (value if is_string_type(field.dataType) else F.lit(None)).cast("string").alias("text"),
    )


def yearly_counts(df: DataFrame, year: str) -> DataFrame:
    """One row per year and column: rows, present values, classes of text, and numbers of at least 0."""
    entries = df.select(F.col(year).alias("year"), F.inline(F.array(*(_entry(f) for f in df.schema if f.name != year))))
    in_text = F.when(F.col("class") <= CLASSES["n_fractional"], F.col("text").try_cast("double"))
    classed = entries.withColumn("class", text_class_code("text")).withColumn("number", F.coalesce("amount", in_text))
    return classed.groupBy("year", "column", "data_type").agg(
        F.count("*").alias("n_rows"),
        F.count_if("present").alias("n_present"),
        *(F.count_if(F.col("class") == code).alias(name) for name, code in CLASSES.items()),
        F.min("number").alias("min_value"),
        F.count_if(F.col("number") >= 0).alias("n_at_least_0"),
        F.approx_count_distinct("text", 0.05).alias("about_distinct"),
    )


def _series(year: str) -> Column:
    """One name for a column as seen before a year, since the rules tell columns apart by name."""
    return F.concat_ws("|", year, "column")


def _before(counts: DataFrame) -> DataFrame:
    """What the rules need of each column before each year but the first."""
    earlier = Window.partitionBy("column").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.select("year", "column", "data_type", *(F.sum(c).over(earlier).alias(c) for c in SUMS), F.min("min_value").over(earlier).alias("min_value"))
    kind = F.col("data_type")
    detected = (
        F.when(kind == "string", detected_type(*map(F.col, CLASSES)))
        .when(kind == "integer", INTEGRAL)
        .when(kind == "floating", FRACTIONAL)
        .otherwise(F.when(F.col("n_present") == 0, UNKNOWN).otherwise(kind))
    )
    return sums.where("n_rows is not null").withColumns({"detected_type": detected, "column_name": _series("year")})


def _few_values(df: DataFrame, counts: DataFrame, year: str, most: int) -> DataFrame:
    """``column, value, first, years`` (rows per year) of values that occur while a column has at most ``most``.

    Years after a column certainly has more are left out before values are grouped: an
    estimate never reaches twice the number where the number is that small.
    """
    full = counts.where(F.col("about_distinct") > 2 * most).groupBy("column").agg(F.min("year").alias("full"))
    texts = [f.name for f in df.schema if is_string_type(f.dataType) and f.name != year]
    entry = (F.struct(F.lit(c).alias("column"), F.col(quote_name(c)).alias("value")) for c in texts)
    each = df.select(F.col(year).alias("year"), F.inline(F.array(*entry).cast("array<struct<column:string,value:string>>"))).where(
        "value is not null"
    )
    open_years = each.join(F.broadcast(full), "column", "left").where("full is null or year <= full")  # one row per column
    per_year = open_years.groupBy("column", "value", "year").agg(F.count("*").alias("n"))
    values = per_year.groupBy("column", "value").agg(F.min("year").alias("first"), F.collect_list(F.struct("year", "n")).alias("years"))
    so_far = Window.partitionBy("column").orderBy("first")
    grown = values.groupBy("column", "first").agg(F.count("*").alias("new")).withColumn("known", F.sum("new").over(so_far))
    return values.join(grown.where(F.col("known") <= most).select("column", "first"), ["column", "first"])


def _histograms(values: DataFrame, before: DataFrame, most: int) -> DataFrame:
    """Values of each column before each year, with their rows then and in the year itself."""
    absent = F.col("n_rows") - F.col("n_present")
    tested = before.select("column", "year", "column_name", "n_rows", "n_present", absent.alias("n_null"))
    earlier, same = (F.filter("years", test) for test in (lambda y: y["year"] < F.col("year"), lambda y: y["year"] == F.col("year")))
    n, now = (F.aggregate(years, F.lit(0).cast("long"), lambda total, y: total + y["n"]) for years in (earlier, same))
    each = values.join(F.broadcast(tested), "column").where("first < year").withColumns({"n_value": n, "n_now": now})
    series = Window.partitionBy("column_name")
    counted = each.withColumns(
        {
            "n_distinct": F.count("*").over(series),
            "n_unique": F.count_if(F.col("n_value") == 1).over(series),
            "n_known": F.sum("n_value").over(series),
        }
    )
    # A column that had too many values by then lacks some of them here, and has no histogram.
    return counted.where((F.col("n_known") == F.col("n_present")) & (F.col("n_distinct") <= most))


def backtest(df: DataFrame, year: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per constraint suggested from the years before ``filed_year``, with the rows of that year that pass.

    ``n_passing`` counts rows without a value as passing, except for the rules on
    completeness. ``holds`` tells whether the share of passing rows reaches ``bound``, or
    1 where there is none. The result is at most six rows per column and year, so it is
    collected once and returned as a local DataFrame.
    """
    dated = df.where(F.col(year).isNotNull())
    counts = yearly_counts(dated, year).persist()
    before = _before(counts).persist()
    values = _few_values(dated, counts, year, rules.max_distinct)
    hist = _histograms(values, before, rules.max_distinct).persist()
    suggested = all_suggestions(before, hist, rules)
    listed = suggested.select("column_name", "rule", F.explode("allowed_values").alias("value")).join(
        hist.select("column_name", "value", "n_now"), ["column_name", "value"]
    )
    n_listed = listed.groupBy("column_name", "rule").agg(F.sum("n_now").alias("n_listed"))
    tested = counts.withColumn("column_name", _series("year"))
    absent = F.col("n_rows") - F.col("n_present")
    of_type = F.when(F.col("data_type") != "string", F.col("n_present"))
    for name, classes in ((INTEGRAL, ["n_integral"]), (FRACTIONAL, ["n_integral", "n_fractional"]), (BOOLEAN, ["n_boolean"])):
        of_type = of_type.when(F.col("suggested_type") == name, reduce(Column.__add__, map(F.col, classes)))
    passing = (
        F.when(F.col("rule").isin("complete", "completeness_bound"), F.col("n_present"))
        .when(F.col("rule") == "type", absent + of_type)
        .when(F.col("rule") == "non_negative", absent + F.col("n_at_least_0"))
        .otherwise(absent + F.coalesce("n_listed", F.lit(0)))
    )
    result = (
        suggested.join(tested, "column_name")
        .join(n_listed, ["column_name", "rule"], "left")
        .withColumn("n_passing", passing)
        .select(
            F.col("year").alias("filed_year"),
            F.col("column").alias("column_name"),
            "rule",
            "bound",
            "n_rows",
            "n_passing",
            (F.col("n_passing") / F.col("n_rows") >= F.coalesce("bound", F.lit(1.0))).alias("holds"),
        )
    )
    rows = result.collect()
    for frame in (counts, before, hist):
        frame.unpersist()
    return df.sparkSession.createDataFrame(rows, result.schema)


def suggestion_backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for filings, numbers and presentation lines against the filings of the next year."""
    sub = read_table(spark, tables_dir, "sub").withColumn("_year", F.year(date_from_yyyymmdd(F.col("filed"))))
    years = sub.groupBy("adsh").agg(F.min("_year").alias("_year"))
    tables = {"sub": sub} | {t: read_table(spark, tables_dir, t).join(years, "adsh") for t in ("num", "pre")}
    return reduce(DataFrame.union, (backtest(df, "_year").select(F.lit(t).alias("table_name"), "*") for t, df in tables.items()))
