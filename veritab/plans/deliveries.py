"""Column profiles of a table that grows by deliveries.

Each delivery is read once. What its profile needs is stored in a form that merges:
counts, sums, extremes, and sketches of the different values and of their order. Reports
on any number of deliveries read these states alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from veritab.functions.values import is_numeric_type
from veritab.operators.metrics import quote_name
from veritab.sources.catalog import stored_paths

# 2^14 registers: a standard error of 0.8% of the number of different values.
DISTINCT_REGISTERS_LOG2 = 14
# Ranks are off by about 0.3% of the values.
ORDER_SKETCH_SIZE = 1000
STATE_SCHEMA = (
    "table_name string, delivery string, column_name string, is_number boolean, n_rows long, n_present long, "
    "different binary, low double, high double, total double, ranked binary"
)


def _column_state(field: StructField) -> Column:
    value = F.col(quote_name(field.name))
    is_number = is_numeric_type(field.dataType)
    number = value.cast("double")
    figures = {
        "low": F.min(number),
        "high": F.max(number),
        "total": F.sum(number),
        "ranked": F.kll_sketch_agg_double(number, ORDER_SKETCH_SIZE),
    }
    kinds = {"low": "double", "high": "double", "total": "double", "ranked": "binary"}
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(is_number).alias("is_number"),
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_present"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_REGISTERS_LOG2).alias("different"),
        *((figure if is_number else F.lit(None).cast(kinds[name])).alias(name) for name, figure in figures.items()),
    )


def stored_states(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery and column, from the runs that ended."""
    done = [path.rsplit("/", 1)[0] for path in stored_paths(spark, f"{folder.rstrip('/')}/states-*/_SUCCESS")]
    return spark.read.schema(STATE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], STATE_SCHEMA)


def take_in(df: DataFrame, table_name: str, delivery: str, folder: str) -> None:
    """Profile the deliveries of ``df`` that ``folder`` does not know yet, and store their states.

    The column ``delivery`` names the delivery of a row; NULL is one too. Where ``df`` is
    partitioned by it, only the new deliveries are read. A run that fails leaves nothing
    that counts. One run at a time takes in deliveries of a table.
    """
    known = stored_states(df.sparkSession, folder).where(F.col("table_name") == table_name).select("delivery").distinct()
    names = {r["delivery"] for r in known.collect()}
    of_row = F.col(quote_name(delivery))
    is_new = F.coalesce(~of_row.isin(sorted(names - {None})), F.lit(None not in names))
    columns = [_column_state(f) for f in df.schema if f.name != delivery]
    states = df.where(is_new).groupBy(of_row.cast("string").alias("delivery")).agg(F.array(*columns).alias("columns"))
    number = len(stored_paths(df.sparkSession, f"{folder.rstrip('/')}/states-*"))
    states.select(F.lit(table_name).alias("table_name"), "delivery", F.inline("columns")).write.parquet(
        f"{folder.rstrip('/')}/states-{number:08d}"
    )


def profiles_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """For each delivery, the profile of every column over all rows up to and with that delivery.

    Deliveries count in the order of their names, the one without a name last. The
    minimum, maximum, mean and median are NULL for columns that hold no numbers.
    """
    so_far = (
        Window.partitionBy("table_name", "column_name")
        .orderBy(F.col("delivery").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = stored_states(spark, folder).select(
        "table_name",
        "delivery",
        "column_name",
        "is_number",
        *(F.sum(c).over(so_far).alias(c) for c in ("n_rows", "n_present", "total")),
        F.hll_union_agg("different").over(so_far).alias("different"),
        F.min("low").over(so_far).alias("low"),
        F.max("high").over(so_far).alias("high"),
        F.kll_merge_agg_double("ranked").over(so_far).alias("ranked"),
    )
    has_numbers = F.col("is_number") & (F.col("n_present") > 0)
    return merged.select(
        "table_name",
        "delivery",
        "column_name",
        "n_rows",
        "n_present",
        F.hll_sketch_estimate("different").alias("approx_distinct"),
        F.col("low").alias("min_value"),
        F.col("high").alias("max_value"),
        F.when(has_numbers, F.col("total") / F.col("n_present")).alias("mean_value"),
        F.when(has_numbers, F.kll_sketch_get_quantile_double("ranked", F.lit(0.5))).alias("approx_median"),
    )
