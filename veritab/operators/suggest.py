"""Constraint suggestion: rules applied to a column profile.

Every rule is a DataFrame transformation of the profile rows (one per column)
or of the histogram rows (at most a bounded number of values per column), so
the suggestions never leave Spark. Each suggestion carries a one-line
``description`` and ``code``, a call to ``veritab.Check`` expressing the same
constraint, plus its parameters as typed columns so it can be checked back.

Default rules and their thresholds:

* ``complete``: no NULL seen.
* ``completeness_bound``: completeness ``p`` with ``0.2 < p < 1``; suggests at
  least ``floor(100 (p - 1.96 sqrt(p (1 - p) / n))) / 100``.
* ``type``: a text column whose values are all integers, numbers or booleans.
* ``value_range``: a text column with at most 120 distinct values of which at
  most 10% occur once; suggests exactly the values seen.
* ``fractional_range``: for the same columns, the most frequent values up to 90%
  coverage (NULL rows count as covered); suggested with a lower bound when
  they cover less than everything.
* ``non_negative``: a numeric column (or numeric-looking text) whose minimum is
  at least 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritab.functions.bounds import share_lower_bound
from veritab.functions.values import BOOLEAN, FRACTIONAL, INTEGRAL, STRING


@dataclass(frozen=True)
class Rules:
    """Thresholds of the default rule set."""

    min_completeness: float = 0.2
    max_distinct: int = 120
    max_rare_share: float = 0.1
    coverage: float = 0.9


DEFAULT_RULES = Rules()

RULE_NAMES = ("complete", "completeness_bound", "type", "value_range", "fractional_range", "non_negative")

SUGGESTION_COLUMNS = ("column_name", "rule", "description", "code")


def py_literal(c: Column) -> Column:
    """A Python string literal for a text value (JSON string syntax, which Python accepts)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def py_list(c: Column) -> Column:
    """A Python list literal for an array of text values."""
    return F.to_json(c)


def quoted_name(c: Column) -> Column:
    return F.concat(F.lit("'"), c, F.lit("'"))


def percent_text(share: Column) -> Column:
    return F.round(share * F.lit(100.0), 2).cast("string")


def suggest_complete(summary: DataFrame) -> DataFrame:
    col = F.col("column_name")
    return summary.where((F.col("n_rows") > 0) & (F.col("n_present") == F.col("n_rows"))).select(
        "column_name",
        F.concat(quoted_name(col), F.lit(" is not null")).alias("description"),
        F.concat(F.lit(".is_complete("), py_literal(col), F.lit(")")).alias("code"),
    )


def suggest_completeness_bound(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    col = F.col("column_name")
    p = F.col("n_present") / F.col("n_rows")
    bounded = summary.where(F.col("n_rows") > 0).select(
        "column_name", p.alias("completeness"), share_lower_bound(p, F.col("n_rows")).alias("bound")
    )
    bound = F.col("bound")
    return bounded.where((F.col("completeness") > rules.min_completeness) & (F.col("completeness") < 1.0)).select(
        "column_name",
        "completeness",
        "bound",
        F.concat(
            quoted_name(col),
            F.lit(" has less than "),
            percent_text(F.lit(1.0) - bound),
            F.lit("% missing values"),
        ).alias("description"),
        F.concat(
            F.lit(".has_completeness("),
            py_literal(col),
            F.lit(", lambda share: share >= "),
            bound.cast("string"),
            F.lit(")"),
        ).alias("code"),
    )


def suggest_type(summary: DataFrame) -> DataFrame:
    col = F.col("column_name")
    t = F.col("detected_type")
    return summary.where(
        (F.col("data_type") == "string") & (F.col("n_present") > 0) & t.isin(INTEGRAL, FRACTIONAL, BOOLEAN)
    ).select(
        "column_name",
        t.alias("suggested_type"),
        F.concat(quoted_name(col), F.lit(" has type "), t).alias("description"),
        F.concat(F.lit(".has_data_type("), py_literal(col), F.lit(", "), py_literal(t), F.lit(")")).alias("code"),
    )


def suggest_non_negative(summary: DataFrame) -> DataFrame:
    col = F.col("column_name")
    numeric = F.col("data_type").isin("integer", "floating") | (
        (F.col("data_type") == "string") & F.col("detected_type").isin(INTEGRAL, FRACTIONAL)
    )
    return summary.where(numeric & (F.col("n_present") > 0) & (F.col("min_value") >= 0)).select(
        "column_name",
        F.concat(quoted_name(col), F.lit(" has no negative values")).alias("description"),
        F.concat(F.lit(".is_non_negative("), py_literal(col), F.lit(")")).alias("code"),
    )


def categorical_histograms(summary: DataFrame, hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Histogram rows of text columns detected String with few distinct values."""
    string_columns = summary.where((F.col("data_type") == "string") & (F.col("detected_type") == STRING)).select(
        "column_name"
    )
    return hist.where(F.col("n_distinct") <= rules.max_distinct).join(
        F.broadcast(string_columns), "column_name", "left_semi"
    )


def _ordered_values(rows: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Collect each column's values ordered by count descending, then value."""
    return rows.groupBy("column_name").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct((-F.col("n_value")).alias("k"), F.col("value").alias("v")))),
            lambda s: s["v"],
        ).alias("allowed_values"),
        *(extra or []),
    )


def _values_text(values: Column) -> Column:
    return F.array_join(F.transform(values, lambda v: F.concat(F.lit("'"), v, F.lit("'"))), ", ")


def suggest_value_range(summary: DataFrame, hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cat = categorical_histograms(summary, hist, rules).where(
        F.col("n_unique") <= F.lit(rules.max_rare_share) * F.col("n_distinct")
    )
    ranges = _ordered_values(cat.where(F.col("value").isNotNull()))
    col = F.col("column_name")
    values = F.col("allowed_values")
    return ranges.select(
        "column_name",
        "allowed_values",
        F.concat(quoted_name(col), F.lit(" has value range "), _values_text(values)).alias("description"),
        F.concat(F.lit(".is_contained_in("), py_literal(col), F.lit(", "), py_list(values), F.lit(")")).alias("code"),
    )


def suggest_fractional_range(summary: DataFrame, hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cat = categorical_histograms(summary, hist, rules).where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.col("n_value").desc(), F.col("value").asc())
    before = F.coalesce(
        F.sum("n_value").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    covered_before = F.col("n_null") + before
    # A value is taken while the rows covered before it are still short of the target share.
    ranked = cat.select(
        "*",
        F.row_number().over(order).alias("rank"),
        covered_before.alias("covered_before"),
    )
    share_before = F.col("covered_before") / F.col("n_rows")
    taken = ranked.where((F.col("rank") == 1) | (share_before < F.lit(rules.coverage)))
    ranges = _ordered_values(
        taken,
        [
            F.first("n_rows").alias("n_rows"),
            (F.first("n_null") + F.sum("n_value")).alias("covered"),
        ],
    )
    p = F.col("covered") / F.col("n_rows")
    with_bound = ranges.select(
        "column_name", "allowed_values", p.alias("coverage"), share_lower_bound(p, F.col("n_rows")).alias("bound")
    ).where(F.col("coverage") < 1.0)
    col = F.col("column_name")
    values = F.col("allowed_values")
    return with_bound.select(
        "column_name",
        "allowed_values",
        "coverage",
        "bound",
        F.concat(
            quoted_name(col),
            F.lit(" has value range "),
            _values_text(values),
            F.lit(" for at least "),
            percent_text(F.col("bound")),
            F.lit("% of values"),
        ).alias("description"),
        F.concat(
            F.lit(".is_contained_in("),
            py_literal(col),
            F.lit(", "),
            py_list(values),
            F.lit(", lambda share: share >= "),
            F.col("bound").cast("string"),
            F.lit(")"),
        ).alias("code"),
    )


def all_suggestions(summary: DataFrame, hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every rule's suggestions with their parameters, one row per (column, rule).

    Columns: column_name, rule, description, code, bound, suggested_type,
    allowed_values (NULL where a rule has no such parameter).
    """
    empty_values = F.lit(None).cast("array<string>")
    parts = [
        suggest_complete(summary).select(
            "column_name", F.lit("complete").alias("rule"), "description", "code",
            F.lit(None).cast("double").alias("bound"), F.lit(None).cast("string").alias("suggested_type"),
            empty_values.alias("allowed_values"),
        ),
        suggest_completeness_bound(summary, rules).select(
            "column_name", F.lit("completeness_bound").alias("rule"), "description", "code",
            "bound", F.lit(None).cast("string").alias("suggested_type"), empty_values.alias("allowed_values"),
        ),
        suggest_type(summary).select(
            "column_name", F.lit("type").alias("rule"), "description", "code",
            F.lit(None).cast("double").alias("bound"), "suggested_type", empty_values.alias("allowed_values"),
        ),
        suggest_value_range(summary, hist, rules).select(
            "column_name", F.lit("value_range").alias("rule"), "description", "code",
            F.lit(None).cast("double").alias("bound"), F.lit(None).cast("string").alias("suggested_type"),
            "allowed_values",
        ),
        suggest_fractional_range(summary, hist, rules).select(
            "column_name", F.lit("fractional_range").alias("rule"), "description", "code",
            "bound", F.lit(None).cast("string").alias("suggested_type"), "allowed_values",
        ),
        suggest_non_negative(summary).select(
            "column_name", F.lit("non_negative").alias("rule"), "description", "code",
            F.lit(None).cast("double").alias("bound"), F.lit(None).cast("string").alias("suggested_type"),
            empty_values.alias("allowed_values"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
