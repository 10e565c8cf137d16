"""What stands out: amounts against their concept, runs against earlier runs, quarters against the one before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.functions.dates import quarter_label
from veritab.plans.tables import read_table, read_tables

# An amount is an outlier beyond this many robust standard deviations.
ROBUST_LIMIT = 3.5
# Standard deviations of a normal distribution in one median absolute deviation.
MAD_SCALE = 0.6745
# Groups whose median absolute deviation is smaller have no usual range.
LEAST_MAD = 1e-9
# Cells per unit in which values are counted before the middle ones are sorted. More of
# them leave fewer values to sort, but move more counts.
CELLS = 100
# A run is judged once so many earlier runs of its series were measured.
LEAST_EARLIER = 5

# Categorical columns whose mix of values is followed over time.
FOLLOWED_COLUMNS = {"sub": ("form", "afs", "fp", "countryba"), "num": ("uom", "qtrs"), "pre": ("stmt", "rfile")}


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (never NULL), and the group's number of rows ``n_values``.

    Values are first counted in narrow cells; only the cells that hold a group's
    middle are then sorted, so no task sorts a whole group. Of an even number of
    values, the median is the mean of the middle two.
    """
    values = df.select(*keys, value)
    cell = F.floor(F.col(value) * CELLS)
    group = Window.partitionBy(*keys)
    cells = (
        values.groupBy(*keys, cell.alias("cell"))
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(group.orderBy("cell")) - F.col("n"))
        .withColumn("n_values", F.sum("n").over(group))
        .withColumn("low", F.floor((F.col("n_values") + 1) / 2))
        .withColumn("high", F.floor(F.col("n_values") / 2) + 1)
        .where("before < high and before + n >= low")
        .drop("n")
    )
    # A value's cell is computed where they meet, not moved with it.
    same = [F.col(f"values.{k}") == F.col(f"cells.{k}") for k in keys] + [cell == F.col("cells.cell")]
    met = values.alias("values").join(cells.alias("cells"), same).select("cells.*", value)
    counted = met.groupBy(*keys, "cell", "before", "n_values", "low", "high", value).count()
    last = F.col("before") + F.sum("count").over(Window.partitionBy(*keys, "cell").orderBy(value))
    ranked = counted.withColumn("last", last).withColumn("first", F.col("last") - F.col("count") + 1)
    middle = [F.max(F.when(F.col(rank).between(F.col("first"), F.col("last")), F.col(value))) for rank in ("low", "high")]
    return ranked.groupBy(*keys, "n_values").agg(((middle[0] + middle[1]) / 2).alias("median"))


def fact_value_outliers(num: DataFrame) -> DataFrame:
    """Numbers far outside the usual size of their concept and unit, such as amounts in the wrong scale.

    The size of an amount is the logarithm of its absolute value. Per (tag, unit),
    the robust z-score relates its distance from the median size to the median
    distance. Missing, zero and infinite amounts have no size and are left out.
    """
    keys = ["tag", "uom"]
    usable = F.col("tag").isNotNull() & F.col("uom").isNotNull() & (F.col("value") != 0) & (F.abs("value") < float("inf"))
    size = F.log10(F.abs("value"))
    amounts = num.where(usable)
    sized = amounts.select(*keys, size.alias("size"))
    usual = grouped_medians(sized, keys, "size")
    distances = sized.join(usual, keys).select(*keys, F.abs(F.col("size") - F.col("median")).alias("size"))
    spread = grouped_medians(distances, keys, "size").where(F.col("median") >= LEAST_MAD)
    stats = usual.join(spread.select(*keys, F.col("median").alias("mad")), keys)
    scored = amounts.join(stats, keys).withColumn("robust_z", MAD_SCALE * (size - F.col("median")) / F.col("mad"))
    return scored.where(F.abs("robust_z") > ROBUST_LIMIT).select(
        "adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value",
        "n_values", F.pow(F.lit(10.0), "median").alias("usual_value"), "robust_z",
    )


def metric_history_anomalies(metrics: DataFrame) -> DataFrame:
    """Every run of every stored constraint, flagged where its share falls far below that of earlier runs.

    A share is an anomaly when it lies more than three standard deviations under
    the mean of the earlier runs of the same feed, dataset and constraint, of
    which at least ``LEAST_EARLIER`` were measured. Later runs change nothing.
    """
    earlier = (
        Window.partitionBy("feed_id", "dataset", "constraint").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    shares = metrics.distinct().withColumn("share", F.when(F.col("n_rows") > 0, F.col("n_passing") / F.col("n_rows")))
    bound = F.avg("share").over(earlier) - 3 * F.stddev_pop("share").over(earlier)
    judged = shares.select(
        "feed_id", "dataset", "constraint", "run_id", "share",
        F.count("share").over(earlier).alias("n_earlier"),
        F.avg("share").over(earlier).alias("mean_earlier"),
        bound.alias("lower_bound"),
    )
    low = (F.col("n_earlier") >= LEAST_EARLIER) & (F.col("share") < F.col("lower_bound") - 1e-9)
    return judged.withColumn("is_anomaly", F.coalesce(low, F.lit(False)))


def category_drift(counts: DataFrame) -> DataFrame:
    """How far each column's mix of values moved since the quarter before.

    ``counts`` has ``column_name, filed_quarter, value, n``. The drift is half the sum
    of the absolute changes of all shares: 0 for an equal mix, 1 for a wholly new
    one, NULL for the first quarter. ``moved_value`` changed its share most.
    """
    quarter = ["column_name", "filed_quarter"]
    in_time = Window.partitionBy("column_name").orderBy("filed_quarter")
    totals = (
        counts.groupBy(*quarter)
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("next_quarter", F.lead("filed_quarter").over(in_time))
        .withColumn("is_first", F.row_number().over(in_time) == 1)
    )
    shares = counts.join(totals, quarter).withColumn("share", F.col("n") / F.col("n_rows"))
    ended = shares.where("next_quarter is not null").select("column_name", "next_quarter", "value", -F.col("share"))
    changes = shares.select(*quarter, "value", "share").union(ended).groupBy(*quarter, "value").agg(F.sum("share").alias("change"))
    moved = changes.groupBy(*quarter).agg(
        F.least(F.sum(F.abs("change")) / 2, F.lit(1.0)).alias("drift"), F.max_by("value", F.abs("change")).alias("moved_value")
    )
    return totals.join(moved, quarter).select(
        *quarter, "n_rows", *(F.when(~F.col("is_first"), F.col(c)).alias(c) for c in ("drift", "moved_value"))
    )


def fact_value_outliers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_value_outliers(read_table(spark, tables_dir, "num"))


def metric_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_history_anomalies(read_table(spark, tables_dir, "metrics"))


def category_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the followed columns of filings, numbers and presentation lines, per filing quarter.

    Rows are counted per filing before they meet its quarter, so a large filing is one row per value.
    """
    quarters = read_table(spark, tables_dir, "sub").select("adsh", quarter_label(F.col("filed")).alias("filed_quarter"))
    frames = []
    for name, columns in FOLLOWED_COLUMNS.items():
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        rows = read_table(spark, tables_dir, name).select("adsh", F.inline(entries))
        per_filing = rows.groupBy("adsh", "column_name", "value").agg(F.count("*").alias("n"))
        dated = per_filing.join(quarters.where("filed_quarter is not null").distinct(), "adsh")
        counts = dated.groupBy("column_name", "filed_quarter", "value").agg(F.sum("n").alias("n"))
        frames.append(category_drift(counts).select(F.lit(name).alias("table_name"), "*"))
    return frames[0].union(frames[1]).union(frames[2])


def printed_statements(pre: DataFrame, num: DataFrame, sub: DataFrame) -> DataFrame:
    """Each presentation line with its amounts for the balance-sheet date of its filing.

    Repeated lines count once. A line has one row per duration and unit reported for
    its concept; the amount is NULL where reports disagree, and its sign is reversed
    where the line is printed so. A line without amounts appears once.
    """
    periods = sub.select("adsh", F.col("period").alias("ddate")).distinct()
    amounts = (
        num.where("coreg is null and value is not null")
        .join(periods, ["adsh", "ddate"])
        .groupBy("adsh", "tag", "version", "qtrs", "uom")
        .agg(F.count_distinct("value").alias("n_amounts"), F.min("value").alias("value"))
    )
    signed = F.when(F.col("negating") == 1, -F.col("value")).otherwise(F.col("value"))
    return pre.distinct().join(amounts, ["adsh", "tag", "version"], "left").select(
        "adsh", "report", "line", "stmt", "plabel", "tag", "version", "qtrs", "uom",
        F.when(F.col("n_amounts") == 1, signed).alias("amount"),
        F.coalesce("n_amounts", F.lit(0)).alias("n_amounts"),
    )


def printed_statements_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return printed_statements(*read_tables(spark, tables_dir, "pre", "num", "sub"))


# Reference SQL (DuckDB dialect, over views named after the tables).

FACT_VALUE_OUTLIERS_SQL = """
WITH sized AS (
  SELECT *, log10(abs(value)) AS size FROM num
  WHERE tag IS NOT NULL AND uom IS NOT NULL AND value <> 0 AND isfinite(value)),
centred AS (
  SELECT *, count(*) OVER (PARTITION BY tag, uom) AS n_values,
         median(size) OVER (PARTITION BY tag, uom) AS middle FROM sized),
measured AS (
  SELECT *, median(abs(size - middle)) OVER (PARTITION BY tag, uom) AS mad FROM centred)
SELECT adsh, tag, version, coreg, ddate, qtrs, uom, value, CAST(n_values AS BIGINT) AS n_values,
       pow(10, middle) AS usual_value, 0.6745 * (size - middle) / mad AS robust_z
FROM measured WHERE mad >= 1e-9 AND abs(0.6745 * (size - middle) / mad) > 3.5
"""

METRIC_HISTORY_SQL = """
WITH shares AS (
  SELECT DISTINCT *, CASE WHEN n_rows > 0 THEN n_passing / n_rows END AS share FROM metrics),
judged AS (
  SELECT feed_id, dataset, "constraint", run_id, share, count(share) OVER earlier AS n_earlier,
         avg(share) OVER earlier AS mean_earlier,
         avg(share) OVER earlier - 3 * stddev_pop(share) OVER earlier AS lower_bound
  FROM shares
  WINDOW earlier AS (PARTITION BY feed_id, dataset, "constraint" ORDER BY run_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(n_earlier >= 5 AND share < lower_bound - 1e-9, false) AS is_anomaly FROM judged
"""

PRINTED_STATEMENTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM pre),
periods AS (SELECT DISTINCT adsh, period FROM sub),
amounts AS (
  SELECT num.adsh, tag, version, qtrs, uom, count(DISTINCT value) AS n, min(value) AS value
  FROM num JOIN periods ON num.adsh = periods.adsh AND num.ddate = periods.period
  WHERE coreg IS NULL AND value IS NOT NULL GROUP BY ALL)
SELECT lines.adsh, report, line, stmt, plabel, lines.tag, lines.version, qtrs, uom,
       CASE WHEN n = 1 THEN CASE WHEN negating = 1 THEN -value ELSE value END END AS amount,
       CAST(coalesce(n, 0) AS BIGINT) AS n_amounts
FROM lines LEFT JOIN amounts
  ON lines.adsh = amounts.adsh AND lines.tag = amounts.tag AND lines.version = amounts.version
"""
