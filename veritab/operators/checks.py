"""Declarative checks: a named, levelled list of constraints on one table.

A constraint pairs a metric with an assertion on its value. ``Check`` is
immutable; every builder method returns a new check, so checks can be shared and
extended freely::

    check = (Check(CheckLevel.ERROR, "Review Check")
             .is_complete("adsh")
             .is_non_negative("filed")
             .is_contained_in("afs", ["1-LAF", "2-ACC"]))

Constraints that test each row (completeness, non-negativity, containment, type)
also expose the row-level predicate, so the same check can split a table into
clean and quarantined rows or be measured per group.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StructType

from veritab.operators.metrics import (
    Completeness,
    ContainedShare,
    Extreme,
    Metric,
    NonNegativeShare,
    RowShare,
    TypeShare,
)


class CheckLevel:
    """Severity reported as the check status when a constraint fails."""

    ERROR = "Error"
    WARNING = "Warning"


SUCCESS = "Success"
FAILURE = "Failure"


def is_one(value: float) -> bool:
    return value == 1.0


@dataclass(frozen=True)
class Constraint:
    """A metric and the assertion its value must satisfy."""

    kind: str
    metric: Metric
    assertion: Callable[[float], bool] = field(compare=False)
    name: str
    rule: str = ""

    @property
    def label(self) -> str:
        return f"{self.kind}Constraint({self.metric.key})"

    @property
    def row_level(self) -> bool:
        return isinstance(self.metric, RowShare) and self.assertion is is_one

    def row_passes(self, schema: StructType) -> Column:
        """Row-level form: true for rows that satisfy the constraint."""
        if not isinstance(self.metric, RowShare):
            raise ValueError(f"{self.label} tests an aggregate, not single rows")
        return self.metric.predicate(schema)


def _name_part(column: str) -> str:
    return re.sub(r"\W+", "_", column)


@dataclass(frozen=True)
class Check:
    """A named group of constraints; its status is Success or its level."""

    level: str
    description: str
    constraints: tuple[Constraint, ...] = ()

    def _add(self, constraint: Constraint) -> "Check":
        return Check(self.level, self.description, self.constraints + (constraint,))

    def is_complete(self, column: str) -> "Check":
        """No value of the column is NULL."""
        return self._add(
            Constraint("Completeness", Completeness(column), is_one, f"complete_{_name_part(column)}", "complete")
        )

    def has_completeness(self, column: str, assertion: Callable[[float], bool]) -> "Check":
        """The share of non-NULL values satisfies the assertion."""
        return self._add(
            Constraint(
                "Completeness",
                Completeness(column),
                assertion,
                f"completeness_{_name_part(column)}",
                "completeness_bound",
            )
        )

    def is_non_negative(self, column: str) -> "Check":
        """No non-NULL value is below zero; NULL passes."""
        return self._add(
            Constraint(
                "Compliance",
                NonNegativeShare(column),
                is_one,
                f"non_negative_{_name_part(column)}",
                "non_negative",
            )
        )

    def is_contained_in(
        self,
        column: str,
        allowed: Sequence[str],
        assertion: Callable[[float], bool] | None = None,
    ) -> "Check":
        """Every non-NULL value, as text, equals one of ``allowed`` exactly; NULL passes.

        With an assertion, the share of NULL or listed rows must satisfy it instead.
        """
        values = tuple(str(v) for v in allowed)
        return self._add(
            Constraint(
                "Compliance",
                ContainedShare(column, values),
                assertion or is_one,
                f"contained_in_{_name_part(column)}",
                "value_range" if assertion is None else "fractional_range",
            )
        )

    def has_data_type(self, column: str, type_name: str) -> "Check":
        """Every non-NULL value has the text form of the type (Integral, Fractional or Boolean)."""
        return self._add(
            Constraint("Compliance", TypeShare(column, type_name), is_one, f"type_{_name_part(column)}", "type")
        )

    def has_min(self, column: str, assertion: Callable[[float], bool]) -> "Check":
        """The smallest non-NULL value satisfies the assertion."""
        return self._add(Constraint("Minimum", Extreme(column, False), assertion, f"min_{_name_part(column)}", "min"))

    def has_max(self, column: str, assertion: Callable[[float], bool]) -> "Check":
        """The largest non-NULL value satisfies the assertion."""
        return self._add(Constraint("Maximum", Extreme(column, True), assertion, f"max_{_name_part(column)}", "max"))
