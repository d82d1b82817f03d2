"""Arithmetic and numeric parsing that always represent missing values as null."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    lit,
    map_values,
    rint,
    transform_values,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from rankdrift.functions import ColumnOrName, as_column

# Spark's cast alone would also accept "1d", "0x1p3", "Infinity" and surrounding whitespace.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Up to 18 digits always fit in a BIGINT.
DIGITS_PATTERN = r"\A[0-9]{1,18}\z"

_FRACTION_STEPS = float(2**30)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def finite_values(numbers: ColumnOrName) -> Column:
    """Apply :func:`finite` to a map's values. Only maps with non-finite values are rebuilt."""
    values = map_values(numbers)
    has_non_finite = (array_max(values) >= math.inf) | (array_min(values) == -math.inf)
    cleaned = transform_values(numbers, lambda _, value: finite(value))
    return when(has_non_finite, cleaned).otherwise(as_column(numbers))


def nullify_non_finite(schema: StructType) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies :func:`finite` to each double column."""
    return {
        field.name: finite(field.name)
        for field in schema
        if field.dataType == DoubleType()
    }


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null for a null operand, a zero denominator or a non-finite result."""
    return finite(try_divide(numerator, denominator))


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change from ``previous`` to ``current``, e.g. 0.1 for a 10% increase."""
    return safe_divide(current, previous) - 1


def round_to_cents(value: ColumnOrName) -> Column:
    """Round half-even to two decimals in double arithmetic: 1.015 gives 1.01, unlike ``bround``."""
    return finite(rint(as_column(value) * 100) / 100)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an integer-valued string as a BIGINT: accepts "12", "12.0" and "1.2e1", not "12.5"."""
    text = as_column(text)
    number = text.try_cast("double")
    integer = when(number == rint(number), number.try_cast("bigint"))
    return when(text.rlike(DECIMAL_PATTERN), coalesce(text.try_cast("bigint"), integer))


def parse_digits(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits with no sign or whitespace as a BIGINT; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def total(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum finite doubles, returning 0 if all are null.

    The last digits of a plain floating-point sum depend on row order, which would break ties
    between segments nondeterministically and make a constant total appear to change. Integer and
    fractional parts are summed separately, each without rounding error for sums below 9e15.
    """
    value = as_column(value)
    integer = rint(value)
    fraction = value - integer
    quantized_fraction = rint(fraction * _FRACTION_STEPS) / _FRACTION_STEPS
    sums = [
        F.sum(part)
        for part in (fraction - quantized_fraction, quantized_fraction, integer)
    ]
    if window is not None:
        sums = [part.over(window) for part in sums]
    return coalesce(sums[0] + sums[1] + sums[2], lit(0.0))
