"""Column expressions for a window of bars stored as an array of structs with `epoch_s` and `close_price`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meancross.functions.prices import is_finite


def max_event_time(bars: Column) -> Column:
    """Return the maximum `epoch_s` in the array."""
    return F.array_max(bars["epoch_s"])


def filter_bars_after(bars: Column, cutoff: Column) -> Column:
    """Return the bars whose event time is strictly after `cutoff`."""
    return F.filter(bars, lambda bar: bar["epoch_s"] > cutoff)


def finite_closes(bars: Column) -> Column:
    """Return the close prices in the array, excluding null, NaN and infinite values."""
    return F.filter(bars["close_price"], is_finite)


def list_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_literal(numbers: Sequence) -> Column:
    """Build an array literal from finite numbers or nested lists of them, avoiding `lit`'s JVM call per element."""

    def to_sql(value: Sequence | float) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, Sequence)
            else f"{float(value)!r}D"
        )

    return F.expr(to_sql(numbers))
