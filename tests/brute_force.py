"""Plain Python reference implementations of the signals, over rows of `(seq, symbol, time, close)`."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from statistics import fmean

from meancross import Lengths


def group_by_symbol(rows: Iterable[tuple]) -> list[list[tuple]]:
    """Group rows by symbol, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return list(groups.values())


def is_buy(ma_short: float, ma_long: float) -> bool:
    """Return whether the short moving average exceeds the long one by more than the rounding tolerance."""
    return ma_short - ma_long > 1e-9 * max(abs(ma_short), abs(ma_long))


def row_signals(series: Iterable[list[tuple]], lengths: Lengths) -> Iterator[tuple]:
    """Yield each row that has a full long window, with both moving averages and the buy flag appended."""
    for rows in series:
        closes = [row[3] for row in rows]
        for end in range(lengths.long, len(rows) + 1):
            means = fmean(closes[end - lengths.short : end]), fmean(
                closes[end - lengths.long : end]
            )
            yield *rows[end - 1], *means, is_buy(*means)


def exponential_signals(
    series: Iterable[list[tuple]], spans: Lengths
) -> Iterator[tuple]:
    """Yield rows like `row_signals`, using exponential moving averages."""
    for rows in series:
        ma_short = ma_long = rows[0][3]
        for row_number, row in enumerate(rows, 1):
            ma_short += 2 / (spans.short + 1) * (row[3] - ma_short)
            ma_long += 2 / (spans.long + 1) * (row[3] - ma_long)
            if row_number >= spans.long:
                yield *row, ma_short, ma_long, is_buy(ma_short, ma_long)


def lateness(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each row of one series with its lag behind the maximum event time seen so far."""
    max_event_time = None
    for row in rows:
        max_event_time = (
            row[2] if max_event_time is None else max(max_event_time, row[2])
        )
        yield *row, max_event_time - row[2]


def tick_signals(rows: list[tuple], lengths: Lengths) -> Iterator[tuple]:
    """Yield the lifetime-based signal of one series at every tick whose short window contains a bar."""
    for tick in sorted({row[2] + age for row in rows for age in range(lengths.short)}):
        means = [
            fmean(row[3] for row in rows if 0 <= tick - row[2] < n)
            for n in (lengths.short, lengths.long)
        ]
        yield tick, *means, is_buy(*means)
