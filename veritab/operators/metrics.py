"""Mergeable table metrics.

A metric is measured in two steps. ``state`` gives aggregate expressions whose
one-row result is a *partial state*: counts, minima and maxima. ``merge`` gives
aggregate expressions that combine any number of such rows into one. Because
every state is a sum, a minimum or a maximum, states of disjoint slices of a
table (files, deliveries, stream batches, partitions) merge to exactly the state
of the whole table. ``value`` turns a merged state into the metric's value on the
driver, where only that single row is present.

All metrics of a verification run are planned together and measured in a single
``DataFrame.agg``, so the table is scanned once however many constraints there are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from veritab.functions.values import (
    BOOLEAN,
    FRACTIONAL,
    INTEGRAL,
    as_number,
    is_numeric_type,
    is_string_type,
    looks_boolean,
    looks_fractional,
    looks_integral,
)


def state_name(key: str) -> str:
    """A stable column name for a metric key that is safe whatever the column name is."""
    return "m_" + hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]


SIZE_STATE = state_name("Size")


class MetricError(Exception):
    """A metric cannot be measured on the given schema."""


def missing_column_message(column: str) -> str:
    return f"Input data does not include column {column}!"


def column_type(schema: StructType, column: str) -> DataType:
    for f in schema.fields:
        if f.name == column:
            return f.dataType
    raise MetricError(missing_column_message(column))


def quote_sql(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Metric:
    """Base of all metrics; ``key`` identifies equal metrics so they are measured once."""

    @property
    def key(self) -> str:
        raise NotImplementedError

    @property
    def columns(self) -> tuple[str, ...]:
        return ()

    @property
    def state_fields(self) -> tuple[str, ...]:
        return (state_name(self.key),)

    def check_schema(self, schema: StructType) -> None:
        for c in self.columns:
            column_type(schema, c)

    def state(self, schema: StructType) -> list[Column]:
        raise NotImplementedError

    def merge(self) -> list[Column]:
        raise NotImplementedError

    def value(self, state: dict) -> float | None:
        raise NotImplementedError


@dataclass(frozen=True)
class Size(Metric):
    """Number of rows, NULLs included."""

    @property
    def key(self) -> str:
        return "Size"

    @property
    def state_fields(self) -> tuple[str, ...]:
        return (SIZE_STATE,)

    def state(self, schema: StructType) -> list[Column]:
        return [F.count(F.lit(1)).alias(SIZE_STATE)]

    def merge(self) -> list[Column]:
        return [F.coalesce(F.sum(SIZE_STATE), F.lit(0)).cast("long").alias(SIZE_STATE)]

    def value(self, state: dict) -> float | None:
        return float(state[SIZE_STATE])


@dataclass(frozen=True)
class RowShare(Metric):
    """Share of rows for which a row-level predicate holds; undefined on an empty table."""

    def predicate(self, schema: StructType) -> Column:
        raise NotImplementedError

    @property
    def count_state(self) -> str:
        return state_name(self.key)

    def state(self, schema: StructType) -> list[Column]:
        return [F.count_if(self.predicate(schema)).alias(self.count_state)]

    def merge(self) -> list[Column]:
        return [F.coalesce(F.sum(self.count_state), F.lit(0)).cast("long").alias(self.count_state)]

    def value(self, state: dict) -> float | None:
        n = state[SIZE_STATE]
        if not n:
            return None
        return state[self.count_state] / n


@dataclass(frozen=True)
class Completeness(RowShare):
    """Share of non-NULL values. An empty string or NaN is a value."""

    column: str

    @property
    def key(self) -> str:
        return f"Completeness({self.column},None)"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self, schema: StructType) -> Column:
        return F.col(quote_name(self.column)).isNotNull()


@dataclass(frozen=True)
class NonNegativeShare(RowShare):
    """Share of rows that are NULL or at least zero.

    Text is read as a number; text that is not a plain number counts as failing.
    """

    column: str

    @property
    def key(self) -> str:
        return f"Compliance({self.column} is non-negative,COALESCE({self.column}, 0.0) >= 0,None)"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self, schema: StructType) -> Column:
        data_type = column_type(schema, self.column)
        c = F.col(quote_name(self.column))
        if is_numeric_type(data_type):
            return c.isNull() | (c >= 0)
        if is_string_type(data_type):
            return c.isNull() | F.coalesce(as_number(c, data_type) >= 0, F.lit(False))
        raise MetricError(
            f"Expected type of column {self.column} to be numeric or text, but found {data_type.simpleString()} instead!"
        )


@dataclass(frozen=True)
class ContainedShare(RowShare):
    """Share of rows that are NULL or whose text equals one of the allowed values exactly."""

    column: str
    allowed: tuple[str, ...]

    @property
    def key(self) -> str:
        listed = ",".join(quote_sql(v) for v in self.allowed)
        return (
            f"Compliance({self.column} contained in {','.join(self.allowed)},"
            f"`{self.column}` IS NULL OR `{self.column}` IN ({listed}),None)"
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self, schema: StructType) -> Column:
        data_type = column_type(schema, self.column)
        c = F.col(quote_name(self.column))
        text = c if is_string_type(data_type) else c.cast("string")
        if not self.allowed:
            return c.isNull()
        return c.isNull() | text.isin(*self.allowed)


@dataclass(frozen=True)
class TypeShare(RowShare):
    """Share of rows that are NULL or whose text has the given type (Integral, Fractional, Boolean)."""

    column: str
    type_name: str

    @property
    def key(self) -> str:
        return f"Compliance({self.column} has type {self.type_name},None)"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self, schema: StructType) -> Column:
        data_type = column_type(schema, self.column)
        c = F.col(quote_name(self.column))
        text = c if is_string_type(data_type) else c.cast("string")
        test = {
            INTEGRAL: looks_integral,
            FRACTIONAL: looks_fractional,
            BOOLEAN: looks_boolean,
        }[self.type_name]
        return c.isNull() | test(text)


@dataclass(frozen=True)
class Extreme(Metric):
    """Minimum or maximum of a numeric column as a double, ignoring NULLs."""

    column: str
    largest: bool = field(default=False)

    @property
    def key(self) -> str:
        kind = "Maximum" if self.largest else "Minimum"
        return f"{kind}({self.column},None)"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def check_schema(self, schema: StructType) -> None:
        data_type = column_type(schema, self.column)
        if not is_numeric_type(data_type):
            raise MetricError(
                f"Expected type of column {self.column} to be numeric, but found {data_type.simpleString()} instead!"
            )

    @property
    def extreme_state(self) -> str:
        return state_name(self.key)

    def state(self, schema: StructType) -> list[Column]:
        c = F.col(quote_name(self.column)).cast("double")
        agg = F.max(c) if self.largest else F.min(c)
        return [agg.alias(self.extreme_state)]

    def merge(self) -> list[Column]:
        c = F.col(self.extreme_state)
        agg = F.max(c) if self.largest else F.min(c)
        return [agg.alias(self.extreme_state)]

    def value(self, state: dict) -> float | None:
        v = state[self.extreme_state]
        return None if v is None else float(v)


def quote_name(column: str) -> str:
    """Backtick-quote a column name so dots and blanks in it are taken literally."""
    return "`" + column.replace("`", "``") + "`"


@dataclass(frozen=True)
class MetricPlan:
    """The distinct metrics of a run, measurable in one aggregation."""

    metrics: tuple[Metric, ...]
    errors: dict = field(default_factory=dict, compare=False, hash=False)

    @staticmethod
    def build(metrics, schema: StructType) -> "MetricPlan":
        seen: dict[str, Metric] = {"Size": Size()}
        errors: dict[str, str] = {}
        for m in metrics:
            if m.key in seen or m.key in errors:
                continue
            try:
                m.check_schema(schema)
            except MetricError as e:
                errors[m.key] = str(e)
                continue
            seen[m.key] = m
        return MetricPlan(tuple(seen.values()), errors)

    def state_columns(self, schema: StructType) -> list[Column]:
        return [c for m in self.metrics for c in m.state(schema)]

    def merge_columns(self) -> list[Column]:
        return [c for m in self.metrics for c in m.merge()]

    def state_fields(self) -> list[str]:
        return [name for m in self.metrics for name in m.state_fields]


def measure_state(df, plan: MetricPlan, schema: StructType | None = None):
    """One-row DataFrame with the partial state of every planned metric (a single scan)."""
    return df.agg(*plan.state_columns(schema or df.schema))


def merge_states(states, plan: MetricPlan):
    """Combine any number of state rows into one."""
    return states.agg(*plan.merge_columns())
