"""References between the raw tables: columns whose values occur in a column of another table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from veritab.operators.metrics import quote_name
from veritab.plans.quality import row_copies
from veritab.plans.tables import SCHEMAS, read_table

# Share of a column's filled rows whose value must occur in the other column.
LEAST_FOUND = 0.95

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS t, '{f.name}' AS c, {isinstance(f.dataType, StringType)} AS k, {f.name}::VARCHAR AS v, hash(whole_row) AS h FROM {name} AS whole_row"
    for name, schema in SCHEMAS.items()
    for f in schema
    if isinstance(f.dataType, (StringType, IntegralType))
)
# The same pairs by joining all columns on their values.
SUGGESTED_REFERENCES_SQL = f"""
WITH held AS (SELECT t, c, k, v, count(*) AS n, min(h) = max(h) AS one FROM ({_VALUES_SQL}) GROUP BY ALL),
totals AS (SELECT t, c, sum(n) FILTER (v IS NOT NULL) AS n_rows, count(v) AS n_values, bool_and(one) AS is_key FROM held GROUP BY ALL),
found AS (
    SELECT a.t, a.c, b.t AS target_table, b.c AS target_column, sum(a.n) AS n_found
    FROM held a JOIN held b ON a.k = b.k AND a.v = b.v AND a.t <> b.t GROUP BY ALL)
SELECT found.t, found.c, target_table, target_column, own.n_rows::BIGINT, (own.n_rows - n_found)::BIGINT, own.n_values, target.is_key
FROM found JOIN totals own ON own.t = found.t AND own.c = found.c
JOIN totals target ON target.t = target_table AND target.c = target_column
WHERE n_found >= {LEAST_FOUND} * own.n_rows
"""


def column_values(df: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """One row per column in ``numbers`` and different value of it in ``df``, with its number of rows.

    A column is given by its number, and a value as two hashes of its kind and text, 128
    bits in all, so that neither names nor long texts are moved.
    """

    def entry(name: str) -> Column:
        kind = F.lit("text" if isinstance(df.schema[name].dataType, StringType) else "integer")
        text = F.col(quote_name(name)).cast("string")
        low, high = (F.when(text.isNotNull(), F.xxhash64(*seed, kind, text)) for seed in ((), (F.lit(1),)))
        return F.struct(F.lit(numbers[name]).alias("column"), low.alias("low"), high.alias("high"))

    # NULLs are one group; whether a column has any matters to a key.
    return df.select(F.inline(F.array(*map(entry, numbers)))).groupBy("column", "low", "high").agg(F.count("*").alias("n"))


def suggested_references(tables: dict[str, DataFrame], least: float = LEAST_FOUND) -> DataFrame:
    """Pairs of columns of different tables where nearly all values of the first occur in the second.

    All columns are grouped by value at once. What matters of a value is which columns
    hold it, and there are few such combinations, so pairs are formed from those alone.
    A column is a key if it has as many values, NULL among them, as its table has different rows.
    """
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema if isinstance(f.dataType, (StringType, IntegralType))]
    numbers = {t: {name: i for i, (table, name) in enumerate(columns) if table == t} for t in tables}
    values = reduce(DataFrame.union, (column_values(df, numbers[t]) for t, df in tables.items() if numbers[t]))
    # One row per combination of columns and column in it; a value that no other column holds counts too.
    held = values.groupBy("low", "high").agg(F.array_sort(F.collect_list(F.struct("column", "n"))).alias("held"))
    inside = F.when(F.col("low").isNotNull(), F.col("held.column")).otherwise(F.array().cast("array<int>"))
    each = held.select(inside.alias("together"), F.inline("held"))
    patterns = each.groupBy("together", "column").agg(F.sum("n").alias("n"), F.count("*").alias("n_values"))
    filled = patterns.where("size(together) > 0")
    totals = filled.groupBy("column").agg(F.sum("n").alias("n_rows"), F.sum("n_values").alias("n_values"))
    table_of = F.element_at(F.lit([t for t, _ in columns]), F.col("column") + 1)
    different = reduce(DataFrame.union, (row_copies(df).agg(F.count("*").alias("n_different")).select(F.lit(t).alias("table"), "*") for t, df in tables.items()))
    held_values = patterns.groupBy("column").agg(F.sum("n_values").alias("n_groups")).withColumn("table", table_of)
    keys = held_values.join(F.broadcast(different), "table").select(F.col("column").alias("target"), (F.col("n_groups") == F.col("n_different")).alias("target_is_key"))
    pairs = filled.select("column", "n", F.explode("together").alias("target")).groupBy("column", "target").agg(F.sum("n").alias("n_found"))
    names = F.lit([name for _, name in columns])
    target_table = F.element_at(F.lit([t for t, _ in columns]), F.col("target") + 1)
    return (
        pairs.where(table_of != target_table)
        .join(totals, "column")
        .where(F.col("n_found") >= F.col("n_rows") * least)
        .join(keys, "target")
        .select(
            table_of.alias("table_name"),
            F.element_at(names, F.col("column") + 1).alias("column_name"),
            target_table.alias("target_table"),
            F.element_at(names, F.col("target") + 1).alias("target_column"),
            "n_rows",
            (F.col("n_rows") - F.col("n_found")).alias("n_missing"),
            "n_values",
            "target_is_key",
        )
    )


def suggested_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggested_references({name: read_table(spark, tables_dir, name) for name in SCHEMAS})
