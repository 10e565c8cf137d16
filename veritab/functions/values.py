"""Column expressions that classify and normalise single values.

Everything here builds a Spark ``Column``; nothing runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Patterns that decide the type a text value looks like. They are Java regular
# expressions; ``\z`` anchors at the very end, because ``$`` would also accept a
# value that ends with a newline.
INTEGRAL_PATTERN = r"^[+-]?[0-9]+\z"
FRACTIONAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
BOOLEAN_VALUES = ("true", "false")

# Names of the detected types, in the order the rules test them.
INTEGRAL = "Integral"
FRACTIONAL = "Fractional"
BOOLEAN = "Boolean"
STRING = "String"
UNKNOWN = "Unknown"

INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
FLOATING_TYPES = (FloatType, DoubleType, DecimalType)


def is_integer_type(data_type: DataType) -> bool:
    return isinstance(data_type, INTEGER_TYPES)


def is_floating_type(data_type: DataType) -> bool:
    return isinstance(data_type, FLOATING_TYPES)


def is_numeric_type(data_type: DataType) -> bool:
    return is_integer_type(data_type) or is_floating_type(data_type)


def is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def is_boolean_type(data_type: DataType) -> bool:
    return isinstance(data_type, BooleanType)


def looks_integral(c: Column) -> Column:
    """True when a text value is an optional sign followed by ASCII digits."""
    return F.substring(c, 1, 1).isin("0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "+", "-") & c.rlike(INTEGRAL_PATTERN)


# Characters a plain number can start with; testing the first character is far
# cheaper than the regular expression, and most text fails it.
NUMBER_START = tuple("0123456789+-.")


def looks_fractional(c: Column) -> Column:
    """True when a text value is a plain decimal number (integers included)."""
    return F.substring(c, 1, 1).isin(*NUMBER_START) & c.rlike(FRACTIONAL_PATTERN)


def looks_boolean(c: Column) -> Column:
    return c.isin(*BOOLEAN_VALUES)


def value_class(c: Column) -> Column:
    """The class of one text value: Integral, Fractional, Boolean or String.

    NULL stays NULL. Blanks around a number make the value a String.
    """
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(looks_integral(c), F.lit(INTEGRAL))
        .when(looks_fractional(c), F.lit(FRACTIONAL))
        .when(looks_boolean(c), F.lit(BOOLEAN))
        .otherwise(F.lit(STRING))
    )


def detected_type(n_integral: Column, n_fractional: Column, n_boolean: Column, n_string: Column) -> Column:
    """Choose a column's type from the counts of its value classes."""
    return (
        F.when((n_integral + n_fractional + n_boolean + n_string) == 0, F.lit(UNKNOWN))
        .when((n_fractional + n_boolean + n_string) == 0, F.lit(INTEGRAL))
        .when((n_boolean + n_string) == 0, F.lit(FRACTIONAL))
        .when((n_integral + n_fractional + n_string) == 0, F.lit(BOOLEAN))
        .otherwise(F.lit(STRING))
    )


def as_number(c: Column, data_type: DataType) -> Column:
    """The value as a double; text that is not a plain number becomes NULL."""
    if is_string_type(data_type):
        return F.when(looks_fractional(c), c.try_cast("double"))
    return c.cast("double")


def canonical_value(c: Column, data_type: DataType) -> Column:
    """The value with floating zero normalised, so 0.0 and -0.0 hash and compare as one."""
    if is_floating_type(data_type) and not isinstance(data_type, DecimalType):
        return F.when(c == 0, F.lit(0.0).cast(data_type)).otherwise(c)
    return c


def canonical_text(c: Column, data_type: DataType) -> Column:
    """A text form of a value that is equal exactly when the values are equal.

    Floating zero is normalised so that 0.0 and -0.0 count as one value;
    timestamps keep their microseconds.
    """
    if is_floating_type(data_type) and not isinstance(data_type, DecimalType):
        c = F.when(c == 0, F.lit(0.0).cast(data_type)).otherwise(c)
    if is_string_type(data_type):
        return c
    return c.cast("string")


def row_hash(values: Sequence[Column], seed: int = 0) -> Column:
    """Hash of several values. Hashing skips NULLs, so which values are NULL is hashed as well."""
    return F.xxhash64(F.lit(seed), *(v.isNull() for v in values), *values)
