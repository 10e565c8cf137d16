"""Declared verification suites of the four raw datasets.

Each suite is one ``Check`` named ``Review Check`` at level Error. The suites
are data, not code paths: every one runs through ``veritab.operators.verify``
in a single scan of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.functions.dates import quarter_label
from veritab.operators.checks import FAILURE, Check, CheckLevel
from veritab.operators.verify import breaks_any, split_rows, verification_report, verify_by_group
from veritab.plans.tables import read_table

REVIEW_CHECK = "Review Check"

# Filer status codes accepted in the filings table.
FILER_STATUS_CODES = ("1-LAF", "4-NON", "2-ACC", "5-SML", "3-SRA")
# Concept data types accepted in the catalog.
TAG_DATATYPES = ("monetary", "member", "shares")
# Rendering formats accepted in presentation lines.
RENDER_FORMATS = ("H",)
# Durations, in quarters, accepted for reported numbers (compared as text).
QUARTER_COUNTS = ("1", "2", "3", "4")


def _review() -> Check:
    return Check(CheckLevel.ERROR, REVIEW_CHECK)


def submissions_suite() -> Check:
    return (
        _review()
        .is_complete("nciks")
        .is_non_negative("nciks")
        .is_complete("name")
        .is_complete("accepted")
        .is_complete("detail")
        .is_non_negative("filed")
        .is_contained_in("afs", FILER_STATUS_CODES)
        .is_complete("zipba")
    )


def tags_suite() -> Check:
    return _review().is_complete("nciks").is_non_negative("nciks").is_contained_in("datatype", TAG_DATATYPES)


def presentation_suite() -> Check:
    return (
        _review()
        .has_min("report", lambda v: v == 3)
        .has_max("report", lambda v: v == 9)
        .is_contained_in("rfile", RENDER_FORMATS)
    )


def numbers_suite() -> Check:
    return (
        _review()
        .is_complete("ddate")
        .is_non_negative("ddate")
        .is_complete("tag")
        .is_complete("value")
        .is_contained_in("qtrs", QUARTER_COUNTS)
    )


def submission_keys_suite() -> Check:
    return _review().is_complete("adsh").is_complete("name")


def number_keys_suite() -> Check:
    return (
        _review()
        .is_complete("adsh")
        .is_complete("tag")
        .is_complete("version")
        .is_complete("ddate")
        .is_non_negative("ddate")
        .is_complete("qtrs")
        .is_non_negative("qtrs")
        .is_complete("uom")
    )


# Suites of one verification run over the four datasets: dataset -> (table, suite).
FOUR_DATASET_SUITES = {
    "submission": ("sub", submissions_suite),
    "tag": ("tag", tags_suite),
    "presentation": ("pre", presentation_suite),
    "numeric": ("num", numbers_suite),
}

# Suites of the key verification run over filings and numbers.
KEY_SUITES = {
    "submission": ("sub", submission_keys_suite),
    "numbers": ("num", number_keys_suite),
}


def suite_report(spark: SparkSession, tables_dir: str, table: str, suite) -> DataFrame:
    return verification_report(read_table(spark, tables_dir, table), suite())


def verification_status_summary(reports: DataFrame) -> DataFrame:
    """Per dataset: constraints run, constraints failed, and the overall status."""
    failed = F.count_if(F.col("constraint_status") == FAILURE)
    return reports.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_constraints"),
        failed.alias("n_failed"),
        F.when(failed == 0, F.lit("Success")).otherwise(F.lit(CheckLevel.ERROR)).alias("check_status"),
    )


def status_diff(report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """Constraints of two runs side by side, flagged when their status changed."""
    a = report_a.select("constraint", F.col("constraint_status").alias("status_a"))
    b = report_b.select("constraint", F.col("constraint_status").alias("status_b"))
    return a.join(b, "constraint", "full").select(
        "constraint", "status_a", "status_b", (~F.col("status_a").eqNullSafe(F.col("status_b"))).alias("changed")
    )


def quarantine(df: DataFrame, check: Check) -> DataFrame:
    """Rows breaking at least one row-level constraint, with the sorted names of those broken."""
    return split_rows(df, check).where(F.size("failed") > 0)


def by_filing_quarter(sub: DataFrame, check: Check) -> DataFrame:
    """The row-level constraints of ``check`` measured per calendar quarter of ``filed``."""
    return verify_by_group(sub, check, "filed_quarter", quarter_label(F.col("filed")))


# Table-level entry points.


def submissions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "sub", submissions_suite)


def tags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "tag", tags_suite)


def presentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "pre", presentation_suite)


def numbers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "num", numbers_suite)


def submission_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "sub", submission_keys_suite)


def number_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suite_report(spark, tables_dir, "num", number_keys_suite)


def four_dataset_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four declared suites, each over its own table, labelled by dataset."""
    reports = [
        suite_report(spark, tables_dir, table, suite).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, (table, suite) in FOUR_DATASET_SUITES.items()
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def compliance_shares(df: DataFrame, check: Check) -> DataFrame:
    """Rows, passing rows and share for every row-level constraint of ``check`` (one scan).

    A constraint on a column that the table lacks has NULL passing rows and share.
    """
    schema = df.schema
    constraints = [c for c in check.constraints if c.row_level]
    measured = [set(c.metric.columns) <= set(df.columns) for c in constraints]
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            (F.count_if(c.row_passes(schema)) if known else F.max(F.lit(None).cast("long"))).alias(f"p{i}")
            for i, (c, known) in enumerate(zip(constraints, measured, strict=True))
        ],
    )
    entries = F.inline(
        F.array(*[F.struct(F.lit(c.label).alias("constraint"), F.col(f"p{i}").alias("n_passing")) for i, c in enumerate(constraints)])
    )
    return counts.select("n_rows", entries).select(
        "constraint",
        "n_rows",
        "n_passing",
        F.when(F.col("n_rows") > 0, F.col("n_passing") / F.col("n_rows")).alias("share"),
    )


def compliance_shares_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured shares of the row-level constraints of the four declared suites."""
    frames = []
    for dataset, (table, suite) in FOUR_DATASET_SUITES.items():
        shares = compliance_shares(read_table(spark, tables_dir, table), suite())
        frames.append(shares.select(F.lit(dataset).alias("dataset"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Shorter column names for publishing reports to readers outside the team.
PUBLISHED_REPORT_NAMES = {
    "check_status": "status",
    "constraint_status": "result",
    "constraint_message": "message",
}


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns by ``mapping``; names the frame does not have are ignored."""
    return df.withColumnsRenamed(mapping)


def published_number_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number-key report with its published column names."""
    return rename_columns(number_keys_report(spark, tables_dir), PUBLISHED_REPORT_NAMES)


def status_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verification_status_summary(four_dataset_reports(spark, tables_dir))


def run_diff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers suite on periods before 2017 (run A) against all numbers (run B)."""
    num = read_table(spark, tables_dir, "num")
    early = num.where(F.col("ddate").isNotNull() & (F.col("ddate") < 20170101))
    return status_diff(verification_report(early, numbers_suite()), verification_report(num, numbers_suite()))


def submissions_by_quarter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_filing_quarter(read_table(spark, tables_dir, "sub"), submissions_suite())


def numbers_failures_by_filing(num: DataFrame) -> DataFrame:
    """Per filing with at least one failing number: all, failing and value-less rows."""
    failing = breaks_any(num, numbers_suite())
    return (
        num.groupBy("adsh")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(failing).alias("n_failing"),
            F.count_if(F.col("value").isNull()).alias("n_missing_value"),
        )
        .where(F.col("n_failing") > 0)
    )


def numbers_failures_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbers_failures_by_filing(read_table(spark, tables_dir, "num"))


# Reference SQL (DuckDB dialect, over views named after the tables).


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _listed(values) -> str:
    return ", ".join(_sql_text(v) for v in values)


# Row-level failure conditions of the numbers suite, by constraint name.
NUMBERS_ROW_FAILURES = {
    "complete_ddate": "ddate IS NULL",
    "non_negative_ddate": "ddate < 0",
    "complete_tag": "tag IS NULL",
    "complete_value": "value IS NULL",
    "contained_in_qtrs": f"qtrs IS NOT NULL AND CAST(qtrs AS VARCHAR) NOT IN ({_listed(QUARTER_COUNTS)})",
}

# Row-level failure conditions of the filing suite, by constraint name.
SUBMISSIONS_ROW_FAILURES = {
    "complete_nciks": "nciks IS NULL",
    "non_negative_nciks": "nciks < 0",
    "complete_name": "name IS NULL",
    "complete_accepted": "accepted IS NULL",
    "complete_detail": "detail IS NULL",
    "non_negative_filed": "filed < 0",
    "contained_in_afs": f"afs IS NOT NULL AND afs NOT IN ({_listed(FILER_STATUS_CODES)})",
    "complete_zipba": "zipba IS NULL",
}


def _failed_list(failures: dict) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in failures.items())
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


NUMBERS_FAILURES_BY_FILING_SQL = f"""
SELECT adsh, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {' OR '.join(f'({c})' for c in NUMBERS_ROW_FAILURES.values())}) AS BIGINT) AS n_failing,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_missing_value
FROM num GROUP BY adsh
HAVING count(*) FILTER (WHERE {' OR '.join(f'({c})' for c in NUMBERS_ROW_FAILURES.values())}) > 0
"""

QUARANTINED_SUBMISSIONS_SQL = f"""
SELECT adsh, cik, failed FROM (SELECT adsh, cik, {_failed_list(SUBMISSIONS_ROW_FAILURES)} AS failed FROM sub) AS flagged
WHERE len(failed) > 0
"""

QUARANTINED_NUMBERS_SQL = f"""
SELECT * FROM (SELECT adsh, tag, version, ddate, qtrs, uom, value, {_failed_list(NUMBERS_ROW_FAILURES)} AS failed FROM num) AS flagged
WHERE len(failed) > 0
"""

FILED_QUARTER_SQL = (
    "CASE WHEN length(CAST(filed AS VARCHAR)) = 8 AND try_strptime(CAST(filed AS VARCHAR), '%Y%m%d') IS NOT NULL "
    "THEN CAST(year(try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')) AS VARCHAR) || '-Q' || "
    "CAST(quarter(try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')) AS VARCHAR) END"
)


def _by_quarter_sql() -> str:
    parts = []
    for constraint, cond in zip(submissions_suite().constraints, SUBMISSIONS_ROW_FAILURES.values()):
        parts.append(
            f"SELECT filed_quarter, {_sql_text(constraint.label)} AS constraint, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS BIGINT) AS n_passing, "
            f"CASE WHEN count(*) FILTER (WHERE coalesce({cond}, false)) = 0 THEN 'Success' ELSE 'Failure' END AS constraint_status "
            f"FROM (SELECT *, {FILED_QUARTER_SQL} AS filed_quarter FROM sub) AS q GROUP BY filed_quarter"
        )
    return "\nUNION ALL\n".join(parts)


SUBMISSIONS_BY_QUARTER_SQL = _by_quarter_sql()


def _report_sql(table: str, check: Check, extreme_tests: dict | None = None, where: str | None = None) -> str:
    """Reference SQL of the verification report of ``check`` over ``table``.

    ``extreme_tests`` gives, per constraint label, the SQL comparison its
    minimum or maximum must satisfy (for example ``= 3``).
    """
    from veritab.operators.metrics import Completeness, ContainedShare, Extreme, NonNegativeShare
    from veritab.plans.tables import SCHEMAS

    columns = set(SCHEMAS[table].fieldNames())
    source = f"(SELECT * FROM {table} WHERE {where})" if where else table
    parts = []
    for i, constraint in enumerate(check.constraints):
        metric = constraint.metric
        label = _sql_text(constraint.label)
        missing = [c for c in metric.columns if c not in columns]
        if missing:
            message = _sql_text(f"Input data does not include column {missing[0]}!")
            parts.append(f"SELECT {i} AS ord, {label} AS \"constraint\", 'Failure' AS constraint_status, {message} AS constraint_message")
            continue
        col = f'"{metric.columns[0]}"'
        if isinstance(metric, Completeness):
            value, test = f"count({col}) / NULLIF(count(*), 0)", "= 1"
        elif isinstance(metric, NonNegativeShare):
            value, test = f"count(*) FILTER (WHERE {col} IS NULL OR {col} >= 0) / NULLIF(count(*), 0)", "= 1"
        elif isinstance(metric, ContainedShare):
            listed = _listed(metric.allowed)
            value, test = f"count(*) FILTER (WHERE {col} IS NULL OR CAST({col} AS VARCHAR) IN ({listed})) / NULLIF(count(*), 0)", "= 1"
        elif isinstance(metric, Extreme):
            value = f"CAST({'max' if metric.largest else 'min'}({col}) AS DOUBLE)"
            test = (extreme_tests or {})[constraint.label]
        else:
            raise ValueError(f"no reference SQL for {constraint.label}")
        undefined = _sql_text(f"Metric could not be computed: column {metric.columns[0]} has no non-NULL value!")
        parts.append(
            f"SELECT {i} AS ord, {label} AS \"constraint\", "
            f"CASE WHEN v IS NOT NULL AND v {test} THEN 'Success' ELSE 'Failure' END AS constraint_status, "
            "CASE WHEN n = 0 THEN 'Metric could not be computed: the table has no rows!' "
            f"WHEN v IS NULL THEN {undefined} WHEN v {test} THEN '' "
            "ELSE 'Value: ' || CAST(v AS VARCHAR) || ' does not meet the constraint requirement!' END AS constraint_message "
            f"FROM (SELECT {value} AS v, count(*) AS n FROM {source}) AS measured"
        )
    union = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT {_sql_text(check.description)} AS \"check\", {_sql_text(check.level)} AS check_level, "
        f"CASE WHEN count(*) FILTER (WHERE constraint_status = 'Failure') OVER () = 0 THEN 'Success' "
        f"ELSE {_sql_text(check.level)} END AS check_status, \"constraint\", constraint_status, constraint_message "
        f"FROM ({union}) AS constraints ORDER BY ord"
    )


PRESENTATION_EXTREMES = {
    "MinimumConstraint(Minimum(report,None))": "= 3",
    "MaximumConstraint(Maximum(report,None))": "= 9",
}

SUBMISSIONS_REPORT_SQL = _report_sql("sub", submissions_suite())
TAGS_REPORT_SQL = _report_sql("tag", tags_suite())
PRESENTATION_REPORT_SQL = _report_sql("pre", presentation_suite(), PRESENTATION_EXTREMES)
NUMBERS_REPORT_SQL = _report_sql("num", numbers_suite())
SUBMISSION_KEYS_REPORT_SQL = _report_sql("sub", submission_keys_suite())
NUMBER_KEYS_REPORT_SQL = _report_sql("num", number_keys_suite())

FOUR_DATASET_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dataset}' AS dataset, * FROM ({_report_sql(table, suite(), PRESENTATION_EXTREMES)}) AS r{i}"
    for i, (dataset, (table, suite)) in enumerate(FOUR_DATASET_SUITES.items())
)

STATUS_SUMMARY_SQL = f"""
SELECT dataset, CAST(count(*) AS BIGINT) AS n_constraints,
       CAST(count(*) FILTER (WHERE constraint_status = 'Failure') AS BIGINT) AS n_failed,
       CASE WHEN count(*) FILTER (WHERE constraint_status = 'Failure') = 0 THEN 'Success' ELSE 'Error' END AS check_status
FROM ({FOUR_DATASET_REPORTS_SQL}) AS reports GROUP BY dataset
"""

RUN_DIFF_SQL = f"""
SELECT a."constraint", a.constraint_status AS status_a, b.constraint_status AS status_b,
       a.constraint_status IS DISTINCT FROM b.constraint_status AS changed
FROM ({_report_sql("num", numbers_suite(), where="ddate IS NOT NULL AND ddate < 20170101")}) AS a
FULL JOIN ({NUMBERS_REPORT_SQL}) AS b ON a."constraint" = b."constraint"
"""

PUBLISHED_NUMBER_KEYS_REPORT_SQL = (
    'SELECT "check", check_level, check_status AS status, "constraint", constraint_status AS result, '
    f"constraint_message AS message FROM ({NUMBER_KEYS_REPORT_SQL}) AS report"
)
