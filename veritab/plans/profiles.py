"""Column profiles and constraint suggestions for the four raw datasets.

Each table is profiled on its own: one wide aggregation for the summary, plus
one unpivoted count where exact distinct counts or histograms are needed.
Results of the four tables are combined with ``unionByName`` into one job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.profile import (
    CLASSES,
    DISTINCT,
    HISTOGRAM_MAX_DISTINCT,
    QUANTILES,
    STATS,
    column_summary,
    columns_of_kind,
    distinct_counts,
    histogram_candidates_of,
    histograms,
    profile,
    value_counts,
)
from veritab.operators.suggest import (
    DEFAULT_RULES,
    Rules,
    all_suggestions,
    suggest_complete,
    suggest_completeness_bound,
    suggest_fractional_range,
    suggest_non_negative,
    suggest_type,
    suggest_value_range,
)
from veritab.plans.tables import PROFILED_TABLES, read_table


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def per_table(
    spark: SparkSession,
    tables_dir: str,
    build: Callable[[DataFrame], DataFrame],
    tables=PROFILED_TABLES,
) -> DataFrame:
    """Apply ``build`` to each table and label its rows with ``table_name``."""
    return union_all(
        [build(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    )


def completeness(df: DataFrame) -> DataFrame:
    return column_summary(df, measures=()).select(
        "column_name",
        "n_rows",
        "n_present",
        F.when(F.col("n_rows") > 0, F.col("n_present") / F.col("n_rows")).alias("completeness"),
    )


NUMERIC_KINDS = ("integer", "floating")


def numeric_summary(df: DataFrame, measures) -> DataFrame:
    return column_summary(df, columns=columns_of_kind(df, NUMERIC_KINDS), measures=measures)


def min_max(df: DataFrame) -> DataFrame:
    return numeric_summary(df, {STATS}).select("column_name", "min_value", "max_value")


def numeric_stats(df: DataFrame) -> DataFrame:
    return (
        numeric_summary(df, {STATS})
        .select(
            "column_name",
            F.col("n_present").alias("n_values"),
            "min_value",
            "max_value",
            "mean_value",
            "sum_value",
            "stddev_value",
        )
    )


def inferred_types(df: DataFrame) -> DataFrame:
    return (
        column_summary(df, columns=columns_of_kind(df, ("string",)), measures={CLASSES})
        .select("column_name", "n_integral", "n_fractional", "n_boolean", "n_string", "detected_type")
    )


def distinct_approx(df: DataFrame) -> DataFrame:
    return column_summary(df, measures={DISTINCT}).select("column_name", "approx_distinct")


def distinct_exact(df: DataFrame) -> DataFrame:
    listed = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return listed.join(distinct_counts(value_counts(df)), "column_name", "left").fillna(0)


def quantiles(df: DataFrame) -> DataFrame:
    return numeric_summary(df, {QUANTILES}).select("column_name", "q25", "q50", "q75")


def histogram_columns(df: DataFrame, kinds=("string", "integer"), max_distinct: int = HISTOGRAM_MAX_DISTINCT) -> list[str]:
    """Columns that can have few enough values for a histogram."""
    return histogram_candidates_of(df, kinds, max_distinct)


def value_histograms(df: DataFrame, max_distinct: int = HISTOGRAM_MAX_DISTINCT) -> DataFrame:
    cols = histogram_columns(df, ("string", "integer"), max_distinct)
    return histograms(df, cols, max_distinct).select("column_name", "value", "n_value", "ratio")


def column_profile(df: DataFrame) -> DataFrame:
    """One profile row per column, from a single scan (see ``veritab.operators.profile.profile``)."""
    return profile(df).select(
        "column_name",
        "n_rows",
        F.when(F.col("n_rows") > 0, F.col("n_present") / F.col("n_rows")).alias("completeness"),
        "n_distinct",
        "detected_type",
        "min_value",
        "max_value",
        "mean_value",
        "sum_value",
        "stddev_value",
    )


def suggestion_inputs(df: DataFrame, rules: Rules = DEFAULT_RULES, measures=(CLASSES,)) -> tuple[DataFrame, DataFrame]:
    """The summary and the histograms of text columns the range rules consider.

    The summary, one row per column, is collected once and returned as a local
    DataFrame. It also tells which columns can have few values, so the table is
    read once for it and once for the histograms.
    """
    summary = column_summary(df, measures={*measures, DISTINCT})
    rows = summary.collect()
    cols = histogram_candidates_of(df, ("string",), rules.max_distinct, rows)
    local = df.sparkSession.createDataFrame(rows, summary.schema).coalesce(1)
    return local, histograms(df, cols, rules.max_distinct)


def suggestions(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every default-rule suggestion for every column of ``df``.

    The result is at most six rows per column, each with at most the
    histogram limit of values, so it is collected once and returned as a
    local DataFrame; the histograms, which several rules read, are persisted
    until then.
    """
    summary, hist = suggestion_inputs(df, rules, (CLASSES, STATS))
    hist.persist()
    result = all_suggestions(summary, hist, rules)
    rows = result.collect()
    hist.unpersist()
    return df.sparkSession.createDataFrame(rows, result.schema)


def rule_for_table(rule: str, df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    if rule == "complete":
        return suggest_complete(column_summary(df, measures=()))
    if rule == "completeness_bound":
        return suggest_completeness_bound(column_summary(df, measures=()), rules)
    if rule == "type":
        return suggest_type(column_summary(df, columns=columns_of_kind(df, ("string",)), measures={CLASSES}))
    if rule == "non_negative":
        return suggest_non_negative(column_summary(df, measures={CLASSES, STATS}))
    summary, hist = suggestion_inputs(df, rules)
    if rule == "value_range":
        return suggest_value_range(summary, hist, rules)
    if rule == "fractional_range":
        return suggest_fractional_range(summary, hist, rules)
    raise ValueError(f"unknown rule {rule}")


# Table-level entry points over the four datasets.


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, completeness)


def min_max_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, min_max)


def numeric_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, numeric_stats)


def inferred_types_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, inferred_types)


def distinct_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, distinct_approx)


def distinct_exact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, distinct_exact)


def quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, quantiles)


def histograms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, value_histograms)


def profiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_table(spark, tables_dir, column_profile)


def _rule_report(rule: str):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return per_table(spark, tables_dir, lambda df: rule_for_table(rule, df))

    report.__name__ = f"suggest_{rule}_report"
    report.__doc__ = f"Suggestions of the ``{rule}`` rule for every column of the four datasets."
    return report


suggest_complete_report = _rule_report("complete")
suggest_completeness_bound_report = _rule_report("completeness_bound")
suggest_type_report = _rule_report("type")
suggest_value_range_report = _rule_report("value_range")
suggest_fractional_range_report = _rule_report("fractional_range")
suggest_non_negative_report = _rule_report("non_negative")


def table_suggestions(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """All default-rule suggestions for one table: column_name, rule, description, code."""
    return suggestions(read_table(spark, tables_dir, table)).select("column_name", "rule", "description", "code")


def submission_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_suggestions(spark, tables_dir, "sub")


def number_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_suggestions(spark, tables_dir, "num")


def tag_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_suggestions(spark, tables_dir, "tag")


def presentation_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_suggestions(spark, tables_dir, "pre")


# Reference SQL (DuckDB dialect, over views named after the tables) for the
# exact per-column reports, generated from the declared table schemas.


def _columns_sql(kinds, statement: Callable[[str, str, str], str]) -> str:
    """``UNION ALL`` of one statement per column of the given kinds (all kinds if None)."""
    from veritab.operators.profile import type_kind
    from veritab.plans.tables import SCHEMAS

    parts = []
    for table in PROFILED_TABLES:
        for field in SCHEMAS[table].fields:
            if kinds is None or type_kind(field.dataType) in kinds:
                label = f"'{table}' AS table_name, '{field.name}' AS column_name"
                parts.append(statement(table, f'"{field.name}"', label))
    return "\nUNION ALL\n".join(parts)


INTEGRAL_SQL_PATTERN = "[+-]?[0-9]+"
FRACTIONAL_SQL_PATTERN = "[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)"

COLUMN_COMPLETENESS_SQL = _columns_sql(
    None,
    lambda t, c, label: f"SELECT {label}, CAST(count(*) AS BIGINT) AS n_rows, CAST(count({c}) AS BIGINT) AS n_present, "
    f"CASE WHEN count(*) > 0 THEN count({c}) / count(*) END AS completeness FROM {t}",
)

COLUMN_MIN_MAX_SQL = _columns_sql(
    ("integer", "floating"),
    lambda t, c, label: f"SELECT {label}, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM {t}",
)

COLUMN_NUMERIC_STATS_SQL = _columns_sql(
    ("integer", "floating"),
    lambda t, c, label: f"SELECT {label}, CAST(count({c}) AS BIGINT) AS n_values, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, avg(CAST({c} AS DOUBLE)) AS mean_value, "
    f"sum(CAST({c} AS DOUBLE)) AS sum_value, stddev_pop(CAST({c} AS DOUBLE)) AS stddev_value FROM {t}",
)


def _inferred_sql(t: str, c: str, label: str) -> str:
    integral = f"regexp_full_match({c}, '{INTEGRAL_SQL_PATTERN}')"
    fractional = f"regexp_full_match({c}, '{FRACTIONAL_SQL_PATTERN}')"
    return (
        f"SELECT {label}, n_integral, n_fractional, n_boolean, n_string, "
        "CASE WHEN n_integral + n_fractional + n_boolean + n_string = 0 THEN 'Unknown' "
        "WHEN n_fractional + n_boolean + n_string = 0 THEN 'Integral' "
        "WHEN n_boolean + n_string = 0 THEN 'Fractional' "
        "WHEN n_integral + n_fractional + n_string = 0 THEN 'Boolean' ELSE 'String' END AS detected_type "
        "FROM (SELECT "
        f"CAST(count(*) FILTER (WHERE {integral}) AS BIGINT) AS n_integral, "
        f"CAST(count(*) FILTER (WHERE {fractional} AND NOT {integral}) AS BIGINT) AS n_fractional, "
        f"CAST(count(*) FILTER (WHERE {c} IN ('true', 'false')) AS BIGINT) AS n_boolean, "
        f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {fractional} AND {c} NOT IN ('true', 'false')) AS BIGINT) AS n_string "
        f"FROM {t}) AS classes"
    )


COLUMN_INFERRED_TYPES_SQL = _columns_sql(("string",), _inferred_sql)

COLUMN_DISTINCT_EXACT_SQL = _columns_sql(
    None,
    lambda t, c, label: f"SELECT {label}, CAST(count(*) AS BIGINT) AS n_distinct, "
    "CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS n_unique "
    f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) AS counted",
)

COLUMN_HISTOGRAMS_SQL = _columns_sql(
    ("string", "integer"),
    lambda t, c, label: f"SELECT {label}, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_value, "
    f"count(*) / (SELECT count(*) FROM {t}) AS ratio FROM {t} GROUP BY {c} "
    f"HAVING (SELECT count(DISTINCT {c}) FROM {t}) <= 120",
)


def table_sizes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw dataset, NULL rows and repeats included."""
    return union_all(
        [read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows") for t in PROFILED_TABLES]
    )


def all_suggestions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every default-rule suggestion of the four datasets: table, column, rule, description, code."""
    return per_table(spark, tables_dir, lambda df: suggestions(df).select("column_name", "rule", "description", "code"))


TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}" for t in PROFILED_TABLES
)
