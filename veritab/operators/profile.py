"""Column profiling in a fixed number of passes, whatever the number of columns.

``column_summary``: one scan computes, for every column at once, the row count,
the non-NULL count and, on request, an approximate distinct count, the value
classes of text columns, numeric statistics and approximate quartiles, as an
aggregation grouped by column over the unpivoted rows.

``typed_value_counts``: every column is unpivoted into ``(column, value)``
pairs, with the value kept in a typed slot, and counted with one ``groupBy``.
Partial aggregation on the map side means a value held by a third of all rows
costs one row per task in the shuffle, not a third of the table. Exact
distinct counts, histograms and the full ``profile`` are derived from these
counts.

Histograms only need low-cardinality columns. A bitmap of hashed values gives a
lower bound of each distinct count; columns above the limit by that bound never
enter the histogram shuffle, and the limit is then applied exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType, TimestampType

from veritab.functions.values import (
    BOOLEAN_VALUES,
    FRACTIONAL,
    FRACTIONAL_PATTERN,
    NUMBER_START,
    INTEGRAL,
    UNKNOWN,
    as_number,
    canonical_value,
    detected_type,
    is_floating_type,
    is_integer_type,
    is_numeric_type,
    is_string_type,
)
from veritab.operators.metrics import quote_name

# Columns with at most this many distinct values get a histogram.
HISTOGRAM_MAX_DISTINCT = 120
# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75)


def type_kind(data_type: DataType) -> str:
    if is_integer_type(data_type):
        return "integer"
    if is_floating_type(data_type):
        return "floating"
    if is_string_type(data_type):
        return "string"
    return data_type.simpleString()


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


# Measures ``column_summary`` can compute; each report asks only for what it needs.
CLASSES = "classes"
STATS = "stats"
DISTINCT = "distinct"
QUANTILES = "quantiles"
DEFAULT_MEASURES = frozenset({CLASSES, STATS, DISTINCT})

# Codes of the value classes of text, computed once per value.
_INTEGRAL, _FRACTIONAL, _BOOLEAN, _STRING = 1, 2, 3, 4


def _sql_pattern(pattern: str) -> str:
    """A regular expression as a Spark SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_class_code(name: str) -> Column:
    """Class of a text value as a small code, with one regular-expression test per value.

    A plain number without a decimal point is Integral; with one, Fractional.
    The test is skipped when the first character cannot start a number. The
    expression is given to Spark as one SQL expression, which keeps building
    plans over wide tables fast.
    """
    c = quote_name(name)
    starts = ", ".join(f"'{ch}'" for ch in NUMBER_START)
    number = f"(substring({c}, 1, 1) IN ({starts}) AND {c} RLIKE {_sql_pattern(FRACTIONAL_PATTERN)})"
    booleans = ", ".join(f"'{b}'" for b in BOOLEAN_VALUES)
    return F.expr(
        f"CAST(CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN {number} AND NOT contains({c}, '.') THEN {_INTEGRAL} "
        f"WHEN {number} THEN {_FRACTIONAL} "
        f"WHEN {c} IN ({booleans}) THEN {_BOOLEAN} ELSE {_STRING} END AS TINYINT)"
    )


def column_summary(
    df: DataFrame,
    quantiles: bool = False,
    columns: Sequence[str] | None = None,
    measures=DEFAULT_MEASURES,
) -> DataFrame:
    """One row per column with counts, value classes and numeric statistics (one scan).

    ``data_type`` is ``integer``, ``floating``, ``string`` or Spark's name of
    any other type. ``measures`` selects what is computed beyond the counts:
    ``classes`` (value classes of text and the detected type), ``stats``
    (min, max, mean, sum, population standard deviation), ``distinct`` (an
    approximate distinct count) and ``quantiles`` (approximate quartiles of
    numeric columns; also set by ``quantiles=True``). Fields not computed are
    NULL. Statistics of text columns are over the values that are plain
    numbers, and kept only when every value is one.

    Every row is unpivoted into one entry per column carrying the value in the
    forms the measures need, and the entries are aggregated grouped by the
    column's number, which is cheaper to compare than its name. The aggregation code has the same size for 5 or 500 columns, and
    the shuffle carries one partial row per column and task. Only the listed
    columns are read from the source.
    """
    measures = set(measures) | ({QUANTILES} if quantiles else set())
    schema: StructType = df.schema
    names = list(columns) if columns is not None else df.columns
    if not measures:
        return _count_summary(df, names)
    want_classes = CLASSES in measures
    want_numbers = STATS in measures or QUANTILES in measures or want_classes
    # Three projections: the class code of each text value is computed once,
    # then the numeric form reuses it, then rows are unpivoted. Spark keeps the
    # projections apart because the code is referenced twice.
    codes, forms, entries = [], [], []
    for i, name in enumerate(names):
        data_type = schema[name].dataType
        c = F.col(quote_name(name))
        text = is_string_type(data_type)
        codes.append(c.alias(f"c{i}"))
        codes.append((text_class_code(name) if (text and want_classes) else _null("tinyint")).alias(f"k{i}"))
    for i, name in enumerate(names):
        data_type = schema[name].dataType
        c, code = F.col(f"c{i}"), F.col(f"k{i}")
        numeric = is_numeric_type(data_type)
        text = is_string_type(data_type)
        if numeric:
            number = c.cast("double")
        elif text and want_numbers and want_classes:
            number = F.when(code <= _FRACTIONAL, c.try_cast("double"))
        elif text and want_numbers:
            number = as_number(c, data_type)
        else:
            number = _null("double")
        forms += [c.isNotNull().alias(f"p{i}"), code.alias(f"k{i}"), number.alias(f"x{i}")]
        if DISTINCT in measures:
            forms.append(F.when(c.isNotNull(), F.xxhash64(canonical_value(c, data_type))).alias(f"h{i}"))
        fields = [
            F.lit(i).alias("i"),
            F.col(f"p{i}").alias("p"),
            F.col(f"k{i}").alias("k"),
            F.col(f"x{i}").alias("x"),
            (F.col(f"x{i}") if numeric else _null("double")).alias("xq"),
        ]
        if DISTINCT in measures:
            fields.append(F.col(f"h{i}").alias("h"))
        entries.append(F.struct(*fields))
    pairs = df.select(*codes).select(*forms).select(F.inline(F.array(*entries)))
    k = F.col("k")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("p")).alias("n_present"),
    ]
    aggs.append(
        F.approx_count_distinct("h", DISTINCT_RSD).alias("approx_distinct")
        if DISTINCT in measures
        else _null("bigint").alias("approx_distinct")
    )
    if want_classes:
        aggs += [
            F.count_if(k == _INTEGRAL).alias("n_integral"),
            F.count_if(k == _FRACTIONAL).alias("n_fractional"),
            F.count_if(k == _BOOLEAN).alias("n_boolean"),
            F.count_if(k == _STRING).alias("n_string"),
        ]
    else:
        aggs += [_null("bigint").alias(n) for n in ("n_integral", "n_fractional", "n_boolean", "n_string")]
    stats = ("min_value", "max_value", "mean_value", "sum_value", "stddev_value")
    if STATS in measures:
        aggs += [
            F.min("x").alias("min_value"),
            F.max("x").alias("max_value"),
            F.avg("x").alias("mean_value"),
            F.sum("x").alias("sum_value"),
            F.stddev_pop("x").alias("stddev_value"),
        ]
    else:
        aggs += [_null("double").alias(n) for n in stats]
    if QUANTILES in measures:
        aggs.append(F.percentile_approx("xq", list(QUARTILES), QUANTILE_ACCURACY).alias("qq"))
    # A table without rows has no entries, yet each of its columns gets a row.
    listed = df.sparkSession.createDataFrame(
        [(i, n, type_kind(schema[n].dataType)) for i, n in enumerate(names)],
        "i int, column_name string, data_type string",
    )
    counted = ["n_rows", "n_present"]
    if DISTINCT in measures:
        counted.append("approx_distinct")
    if want_classes:
        counted += ["n_integral", "n_fractional", "n_boolean", "n_string"]
    measured = pairs.groupBy("i").agg(*aggs)
    summary = listed.join(measured, "i", "left").fillna(0, counted)
    kind = F.col("data_type")
    is_text = kind == "string"
    classes = [F.col(n) for n in ("n_integral", "n_fractional", "n_boolean", "n_string")]
    detected = (
        F.when(is_text, detected_type(*classes) if want_classes else _null("string"))
        .when(kind == "integer", F.lit(INTEGRAL))
        .when(kind == "floating", F.lit(FRACTIONAL))
        .when(F.col("n_present") == 0, F.lit(UNKNOWN))
        .otherwise(kind)
    )
    numeric_column = kind.isin("integer", "floating") | detected.isin(INTEGRAL, FRACTIONAL)
    quartiles = (
        [F.col("qq")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))]
        if QUANTILES in measures
        else [_null("double").alias(q) for q in ("q25", "q50", "q75")]
    )
    return summary.select(
        "column_name",
        "data_type",
        "n_rows",
        "n_present",
        "approx_distinct",
        *[F.when(is_text, F.col(n)).cast("long").alias(n) for n in ("n_integral", "n_fractional", "n_boolean", "n_string")],
        *quartiles,
        detected.alias("detected_type"),
        *[F.when(numeric_column, F.col(c)).alias(c) for c in stats],
    )


def _count_summary(df: DataFrame, names: list[str]) -> DataFrame:
    """Row and non-NULL counts only: one narrow aggregation, reshaped to a row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.col(quote_name(n))).alias(f"p{i}") for i, n in enumerate(names)])
    schema = df.schema
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.lit(type_kind(schema[n].dataType)).alias("data_type"),
                    F.col("n").alias("n_rows"),
                    F.col(f"p{i}").alias("n_present"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    kind = F.col("data_type")
    return counts.select(rows).select(
        "column_name",
        "data_type",
        "n_rows",
        "n_present",
        _null("bigint").alias("approx_distinct"),
        *[_null("bigint").alias(n) for n in ("n_integral", "n_fractional", "n_boolean", "n_string")],
        *[_null("double").alias(q) for q in ("q25", "q50", "q75")],
        F.when(kind == "integer", F.lit(INTEGRAL))
        .when(kind == "floating", F.lit(FRACTIONAL))
        .otherwise(_null("string"))
        .alias("detected_type"),
        *[_null("double").alias(c) for c in ("min_value", "max_value", "mean_value", "sum_value", "stddev_value")],
    )


def columns_of_kind(df: DataFrame, kinds: Sequence[str]) -> list[str]:
    """Names of the columns whose kind (``integer``, ``floating``, ``string``, ...) is listed."""
    return [f.name for f in df.schema.fields if type_kind(f.dataType) in kinds]


def typed_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """Rows per exact value of each column: ``k, l, d, s, n`` plus the column names and kinds.

    ``k`` is the column's index; the value sits in a typed slot (integers and
    timestamps as 64-bit integers in ``l``, floating values in ``d`` with
    -0.0 folded into 0.0, text in ``s``), so no value is turned into text
    before the shuffle. NULL is its own group with every slot NULL. Partial
    aggregation on the map side absorbs values held by many rows.
    """
    schema = df.schema
    names = list(columns) if columns is not None else df.columns
    entries, kinds = [], []
    for i, n in enumerate(names):
        data_type = schema[n].dataType
        c = F.col(quote_name(n))
        whole, real, text = _null("bigint"), _null("double"), _null("string")
        if is_integer_type(data_type):
            whole, kind = c.cast("bigint"), "integer"
        elif isinstance(data_type, TimestampType):
            whole, kind = F.unix_micros(c), "timestamp"
        elif is_floating_type(data_type) and not isinstance(data_type, DecimalType):
            real, kind = canonical_value(c, data_type).cast("double"), "floating"
        elif is_string_type(data_type):
            text, kind = c, "string"
        else:
            text, kind = c.cast("string"), type_kind(data_type)
        kinds.append(kind)
        entries.append(F.struct(F.lit(i).alias("k"), whole.alias("l"), real.alias("d"), text.alias("s")))
    if not names:
        empty = df.sparkSession.createDataFrame([], "k int, l bigint, d double, s string, n bigint")
        return empty, names, kinds
    pairs = df.select(F.inline(F.array(*entries)))
    return pairs.groupBy("k", "l", "d", "s").agg(F.count(F.lit(1)).alias("n")), names, kinds


def _lookup(values: Sequence[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, value, n``: rows per exact value of each column, NULL as its own value.

    ``value`` is the text of each distinct value (the decimal text of
    integers), built after the aggregation from ``typed_value_counts``.
    """
    counts, names, kinds = typed_value_counts(df, columns)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    kind = _lookup(kinds, F.col("k"))
    value = (
        F.when(kind == "timestamp", F.timestamp_micros(F.col("l")).cast("string"))
        .when(F.col("l").isNotNull(), F.col("l").cast("string"))
        .when(F.col("d").isNotNull(), F.col("d").cast("string"))
        .otherwise(F.col("s"))
    )
    return counts.select(_lookup(names, F.col("k")).alias("column_name"), value.alias("value"), "n")


def profile(df: DataFrame) -> DataFrame:
    """Full column profile from one scan and one shuffle.

    Everything is derived from ``typed_value_counts``: row and non-NULL
    counts, exact distinct and unique counts, the value classes of text (one
    pattern test per distinct value, weighted by its count) and numeric
    statistics (weighted sums; the population variance uses a second pass over
    the distinct values against one mean per column, a lookup bounded by the
    schema width). Columns: column_name, data_type, n_rows, n_present,
    n_distinct, n_unique, n_integral, n_fractional, n_boolean, n_string,
    detected_type, min_value, max_value, mean_value, sum_value, stddev_value.
    """
    counts, names, kinds = typed_value_counts(df)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string")
    kind = _lookup(kinds, F.col("k"))
    l, d, s, n = F.col("l"), F.col("d"), F.col("s"), F.col("n")
    present = l.isNotNull() | d.isNotNull() | s.isNotNull()
    code = F.when(kind == "string", text_class_code("s"))
    number = (
        F.when(kind == "integer", l.cast("double"))
        .when(kind == "floating", d)
        .when(code <= _FRACTIONAL, s.try_cast("double"))
    )
    values = counts.select("k", "n", present.alias("present"), code.alias("code"), number.alias("x"))
    weighted = F.when(F.col("x").isNotNull(), n)
    first = values.groupBy("k").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("present"), n)), F.lit(0)).alias("n_present"),
        F.count_if(F.col("present")).alias("n_distinct"),
        F.count_if(F.col("present") & (n == 1)).alias("n_unique"),
        *[
            F.coalesce(F.sum(F.when(F.col("code") == c, n)), F.lit(0)).alias(name)
            for c, name in ((_INTEGRAL, "n_integral"), (_FRACTIONAL, "n_fractional"), (_BOOLEAN, "n_boolean"), (_STRING, "n_string"))
        ],
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.sum(F.col("x") * n).alias("sum_value"),
        F.sum(weighted).alias("n_numbers"),
    ).withColumn("mean_value", F.col("sum_value") / F.col("n_numbers"))
    means = F.broadcast(first.select("k", F.col("mean_value").alias("mu")))
    # No filter on ``x`` here: the value counts stay the same subtree as above,
    # so Spark reuses their exchange instead of scanning the table again.
    second = (
        values.join(means, "k")
        .groupBy("k")
        .agg(F.sum(n * (F.col("x") - F.col("mu")) * (F.col("x") - F.col("mu"))).alias("m2"))
    )
    all_columns = spark.createDataFrame([(i,) for i in range(len(names))], "k int")
    merged = all_columns.join(first, "k", "left").join(second, "k", "left")
    kind = _lookup(kinds, F.col("k"))
    is_text = kind == "string"
    classes = [F.col(c) for c in ("n_integral", "n_fractional", "n_boolean", "n_string")]
    n_present = F.coalesce(F.col("n_present"), F.lit(0))
    detected = (
        F.when(is_text, detected_type(*classes))
        .when(kind == "integer", F.lit(INTEGRAL))
        .when(kind == "floating", F.lit(FRACTIONAL))
        .when(n_present == 0, F.lit(UNKNOWN))
        .otherwise(kind)
    )
    numeric = kind.isin("integer", "floating") | detected.isin(INTEGRAL, FRACTIONAL)
    stddev = F.sqrt(F.col("m2") / F.col("n_numbers"))
    return merged.select(
        _lookup(names, F.col("k")).alias("column_name"),
        kind.alias("data_type"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        n_present.cast("long").alias("n_present"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        *[
            F.when(is_text, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
            for c in ("n_integral", "n_fractional", "n_boolean", "n_string")
        ],
        detected.alias("detected_type"),
        *[
            F.when(numeric, v).alias(name)
            for v, name in (
                (F.col("min_value"), "min_value"),
                (F.col("max_value"), "max_value"),
                (F.col("mean_value"), "mean_value"),
                (F.col("sum_value"), "sum_value"),
                (stddev, "stddev_value"),
            )
        ],
    )


def distinct_counts(counts: DataFrame) -> DataFrame:
    """``column_name, n_distinct, n_unique`` from ``value_counts``; NULL is not a value."""
    present = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.count_if(present).alias("n_distinct"),
        F.count_if(present & (F.col("n") == 1)).alias("n_unique"),
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    max_distinct: int = HISTOGRAM_MAX_DISTINCT,
) -> DataFrame:
    """``column_name, value, n_value, ratio, n_distinct, n_unique`` for columns with few values.

    ``columns`` should already be low-cardinality candidates; the limit of
    ``max_distinct`` non-NULL values is then applied exactly. The window runs
    over one candidate column's values, which the candidate choice bounds.
    """
    counts = value_counts(df, columns)
    per_column = Window.partitionBy("column_name")
    present = F.col("value").isNotNull()
    with_stats = counts.select(
        "column_name",
        "value",
        F.col("n").alias("n_value"),
        (F.col("n") / F.sum("n").over(per_column)).alias("ratio"),
        F.count(F.when(present, F.lit(1))).over(per_column).alias("n_distinct"),
        F.count(F.when(present & (F.col("n") == 1), F.lit(1))).over(per_column).alias("n_unique"),
        F.sum(F.when(~present, F.col("n")).otherwise(F.lit(0))).over(per_column).alias("n_null"),
        F.sum("n").over(per_column).alias("n_rows"),
    )
    return with_stats.where(F.col("n_distinct") <= max_distinct)


def histogram_candidates_of(
    df: DataFrame,
    kinds: Sequence[str],
    max_distinct: int = HISTOGRAM_MAX_DISTINCT,
    summary: Sequence[Row] | None = None,
) -> list[str]:
    """Columns of the given kinds that can have at most ``max_distinct`` values.

    With the rows of a ``column_summary`` that has the ``distinct`` measure, nothing
    is read: its estimate never reaches twice the number of so few values, so the
    columns up to there hold all that are within the limit. Otherwise, the values of a column are hashed into the 32,768 bits of a bitmap. There are
    never more bits set than distinct values, so no column within the limit is
    left out; the few others that pass are dropped by the exact count later. One
    aggregation, whose single row (one number per column) reaches the driver.
    """
    names = columns_of_kind(df, kinds)
    if not names:
        return []
    if summary is not None:
        estimates = {r["column_name"]: r["approx_distinct"] for r in summary}
        return [n for n in names if estimates[n] <= 2 * max_distinct]
    bits = []
    for i, n in enumerate(names):
        c = F.col(quote_name(n))
        bit = F.bitmap_bit_position(F.when(c.isNotNull(), F.xxhash64(c)))
        bits.append(F.bitmap_count(F.bitmap_construct_agg(bit)).alias(f"d{i}"))
    row = df.agg(*bits).first()
    return [n for i, n in enumerate(names) if row[f"d{i}"] <= max_distinct]
