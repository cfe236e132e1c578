"""Strict parsers for numeric strings, and guards for stored doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, percentile_approx, when

# Spark's casts also accept forms such as "10d" or "0x1p3", so validate strings before casting.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NON_FINITE_PATTERN = r"(?i)\A *+[+-]?+(?:nan|inf|infinity) *+\z"

DECIMAL_PLACES = 6
EPSILON = 1e-9


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) <= sys.float_info.max, value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; infinite on overflow, null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, but map NaN and infinity literals to NaN."""
    return coalesce(
        parse_decimal(text), when(text.rlike(_NON_FINITE_PATTERN), float("nan"))
    )


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def round_to_precision(value: Column) -> Column:
    """Round to six decimal places so that sums do not depend on summation order."""
    return F.round(value, DECIMAL_PLACES)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with zero to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def approx_percentiles(value: Column, *percents: int) -> dict[str, Column]:
    """Return approximate percentile aggregates keyed by ``pNN``, with at most 0.1% rank error.

    They share one bounded-size sketch, which is all that a task shuffles per group.
    """
    estimates = percentile_approx(value, [percent / 100 for percent in percents], 1000)
    return {
        f"p{percent:02d}": get(estimates, index)
        for index, percent in enumerate(percents)
    }


def count_true(conditions: list[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    first, *rest = (when(condition, 1).otherwise(0) for condition in conditions)
    return sum(rest, first)
