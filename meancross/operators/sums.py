"""Trailing sums over an ordered window, at a per-row cost logarithmic in the window length.

Spark recomputes a sliding frame for every row. The usual workaround, a running total minus its own
lag, lets a single outlier price degrade the precision of every later sum. This module combines block sums
of 10 rows into blocks of 100, then 1,000, and assembles each window according to the decimal digits of its
length. Nothing is subtracted, and a 2,000-row window takes about 30 additions.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

RADIX = 10


class TrailingSum(NamedTuple):
    """A sum over the last `length` values of a double column, weighting the value at lag `k` by `decay ** k`."""

    column: str
    length: int
    decay: float = 1.0


def with_trailing_sums(
    rows: DataFrame, window: WindowSpec, specs: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add one trailing sum column per entry in `specs`. Incomplete frames sum the available rows."""
    sources = list(dict.fromkeys((spec.column, spec.decay) for spec in specs.values()))

    def get_block_name(spec: TrailingSum, block_size: int) -> str:
        return (
            spec.column
            if block_size == 1
            else f"_sum{sources.index((spec.column, spec.decay))}_{block_size}"
        )

    def sum_blocks(spec: TrailingSum, block_sizes: Sequence[int]) -> Column:
        if spec.decay == 1.0 and set(block_sizes) == {1}:
            return F.sum(spec.column).over(window.rowsBetween(1 - len(block_sizes), 0))
        terms = [F.col(get_block_name(spec, block_sizes[0]))]
        offset = block_sizes[0]
        for block_size in block_sizes[1:]:
            lagged_sum = F.lag(get_block_name(spec, block_size), offset, 0.0).over(
                window
            )
            terms.append(
                lagged_sum if spec.decay == 1.0 else lagged_sum * spec.decay**offset
            )
            offset += block_size
        return reduce(add, terms)

    temp_columns: list[str] = []
    block_size = RADIX
    while level := {
        get_block_name(spec, block_size): spec
        for spec in specs.values()
        if spec.length >= block_size
    }:
        child_sizes = [block_size // RADIX] * RADIX
        rows = rows.withColumns(
            {name: sum_blocks(spec, child_sizes) for name, spec in level.items()}
        )
        temp_columns.extend(level)
        block_size *= RADIX
    totals = {
        name: sum_blocks(spec, list(_decompose_length(spec.length)))
        for name, spec in specs.items()
    }
    return rows.withColumns(totals).drop(*temp_columns)


def _decompose_length(length: int) -> Iterator[int]:
    """Yield powers of the radix that sum to `length`: 213 gives 1, 1, 1, 10, 100, 100."""
    block_size = 1
    while length:
        length, digit = divmod(length, RADIX)
        yield from [block_size] * digit
        block_size *= RADIX
