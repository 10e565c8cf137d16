"""Verification: measure every constraint of a set of checks in one scan and report.

``verify`` plans the distinct metrics of all checks, measures them with a single
``agg`` (partial aggregation on the executors, one small row to the driver),
and asserts each constraint on that row. Constraints on absent columns, or whose
metric does not apply to the column's type, fail with a message while all others
are still measured. A failed constraint never stops the run.

The report has one row per constraint: check, check_level, check_status,
constraint, constraint_status and constraint_message.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from veritab.operators.checks import FAILURE, SUCCESS, Check
from veritab.operators.metrics import SIZE_STATE, MetricPlan, measure_state, merge_states

REPORT_COLUMNS = (
    "check",
    "check_level",
    "check_status",
    "constraint",
    "constraint_status",
    "constraint_message",
)
REPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in REPORT_COLUMNS])


def failure_message(value: float) -> str:
    return f"Value: {value!r} does not meet the constraint requirement!"


@dataclass(frozen=True)
class VerificationResult:
    """Outcome of a run: overall status and one report row per constraint."""

    status: str
    rows: tuple[tuple[str, ...], ...]

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), REPORT_SCHEMA)


def plan_for(checks: Sequence[Check], schema: StructType) -> MetricPlan:
    return MetricPlan.build([c.metric for check in checks for c in check.constraints], schema)


def metric_state(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One-row partial state of all metrics the checks need (one scan of ``df``)."""
    return measure_state(df, plan_for(checks, df.schema), df.schema)


def combine_states(states: DataFrame, checks: Sequence[Check], schema: StructType) -> DataFrame:
    """Merge state rows of disjoint slices of one table into the state of their union."""
    return merge_states(states, plan_for(checks, schema))


def evaluate(checks: Sequence[Check], schema: StructType, state: dict) -> VerificationResult:
    """Assert every constraint on a merged metric state (a plain dict of one row)."""
    plan = plan_for(checks, schema)
    rows: list[tuple[str, ...]] = []
    overall = SUCCESS
    for check in checks:
        outcomes = []
        for constraint in check.constraints:
            metric = constraint.metric
            if metric.key in plan.errors:
                outcomes.append((constraint, FAILURE, plan.errors[metric.key]))
                continue
            value = metric.value(state)
            if value is None:
                if not state.get(SIZE_STATE):
                    message = "Metric could not be computed: the table has no rows!"
                else:
                    message = f"Metric could not be computed: column {metric.columns[0]} has no non-NULL value!"
                outcomes.append((constraint, FAILURE, message))
                continue
            try:
                passed = bool(constraint.assertion(value))
            except Exception as e:
                outcomes.append((constraint, FAILURE, f"Can't execute the assertion: {e}!"))
                continue
            outcomes.append((constraint, SUCCESS if passed else FAILURE, "" if passed else failure_message(value)))
        check_status = SUCCESS if all(o[1] == SUCCESS for o in outcomes) else check.level
        if check_status != SUCCESS and overall == SUCCESS:
            overall = check.level
        for constraint, status, message in outcomes:
            rows.append((check.description, check.level, check_status, constraint.label, status, message))
    return VerificationResult(overall, tuple(rows))


def unmeasured(check: Check, reason: str) -> VerificationResult:
    """Every constraint of ``check`` failed for one reason, such as a table that cannot be read."""
    rows = tuple((check.description, check.level, check.level, c.label, FAILURE, reason) for c in check.constraints)
    return VerificationResult(check.level, rows)


def verify(df: DataFrame, checks: Check | Iterable[Check]) -> VerificationResult:
    """Run the checks on ``df`` with one aggregation over the whole table."""
    checks = [checks] if isinstance(checks, Check) else list(checks)
    row = metric_state(df, checks).first()
    return evaluate(checks, df.schema, row.asDict())


def verification_report(df: DataFrame, checks: Check | Iterable[Check]) -> DataFrame:
    """The per-constraint report of ``verify`` as a DataFrame."""
    return verify(df, checks).report(df.sparkSession)


def verify_by_group(df: DataFrame, check: Check, group: str, group_expr=None) -> DataFrame:
    """Measure the row-level constraints of ``check`` separately for every group.

    One aggregation grouped by ``group``: rows of each group, and rows of it that
    satisfy each constraint. Partial aggregation keeps a large group from
    becoming one large task. Returns ``group, constraint, n_rows, n_passing,
    constraint_status`` with one row per group and constraint.
    """
    schema = df.schema
    constraints = [c for c in check.constraints if c.row_level]
    keyed = df if group_expr is None else df.withColumn(group, group_expr)
    counts = keyed.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(c.row_passes(schema)).alias(f"p{i}") for i, c in enumerate(constraints)],
    )
    per_constraint = F.inline(
        F.array(
            *[
                F.struct(F.lit(c.label).alias("constraint"), F.col(f"p{i}").alias("n_passing"))
                for i, c in enumerate(constraints)
            ]
        )
    )
    return counts.select(group, "n_rows", per_constraint).select(
        group,
        "constraint",
        "n_rows",
        F.col("n_passing").cast("long").alias("n_passing"),
        F.when(F.col("n_passing") == F.col("n_rows"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias(
            "constraint_status"
        ),
    )


def breaks_any(df: DataFrame, check: Check):
    """True for rows that break at least one row-level constraint of ``check``."""
    schema = df.schema
    tests = [~c.row_passes(schema) for c in check.constraints if c.row_level]
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def split_rows(df: DataFrame, check: Check, reasons: str = "failed") -> DataFrame:
    """Add the sorted names of the row-level constraints each row breaks.

    Rows with an empty ``reasons`` array are clean; the others are quarantined.
    """
    schema = df.schema
    failures = [F.when(~c.row_passes(schema), F.lit(c.name)) for c in check.constraints if c.row_level]
    return df.withColumn(reasons, F.array_sort(F.array_compact(F.array(*failures))))
