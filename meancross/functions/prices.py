"""Column expressions for validating, rounding and comparing prices and moving averages."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two averages are treated as equal within this tolerance, relative to the larger one. Without it,
# floating-point error alone would trigger a buy signal on a constant price.
TIE_TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(price: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return as_column(price).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(price: Column | str) -> Column:
    """Replace NaN and infinite prices with null."""
    return F.when(is_finite(price), as_column(price))


def round_to_long(value: Column | str) -> Column:
    """Round a double to a long, with ties away from zero. Return null for non-finite values or on overflow."""
    value = as_column(value)
    truncated = F.when((value >= -(2.0**63)) & (value < 2.0**63), value).cast("long")
    return truncated + (2 * (value - truncated)).cast("long")


def exceeds(left: Column | str, right: Column | str) -> Column:
    """Return whether `left` exceeds `right` by more than the relative tolerance, or null if either is null."""
    left, right = as_column(left), as_column(right)
    return left - right > TIE_TOLERANCE * F.greatest(F.abs(left), F.abs(right))


def buy_flag() -> Column:
    """Return the buy signal: true for every row where `ma_short` exceeds `ma_long`."""
    return exceeds("ma_short", "ma_long")
