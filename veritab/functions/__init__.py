"""Column-level building blocks: value classes, bounds and date helpers."""

from veritab.functions.bounds import share_lower_bound, share_lower_bound_value
from veritab.functions.values import (
    BOOLEAN,
    FRACTIONAL,
    INTEGRAL,
    STRING,
    UNKNOWN,
    as_number,
    canonical_text,
    detected_type,
    looks_boolean,
    looks_fractional,
    looks_integral,
    value_class,
)

__all__ = [
    "BOOLEAN",
    "FRACTIONAL",
    "INTEGRAL",
    "STRING",
    "UNKNOWN",
    "as_number",
    "canonical_text",
    "detected_type",
    "looks_boolean",
    "looks_fractional",
    "looks_integral",
    "share_lower_bound",
    "share_lower_bound_value",
    "value_class",
]
