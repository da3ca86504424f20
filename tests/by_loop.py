"""Plain Python reference implementations of the analytic queries, run over a data directory's rows.

Each registered function is named after a query, takes a `Tables` and yields that query's expected rows.
"""

import datetime
import math
from collections import Counter, defaultdict
from functools import cached_property
from itertools import accumulate, combinations, pairwise, product
from statistics import fmean, geometric_mean, linear_regression, pstdev
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import is_buy
from tests.made_up import DAY

REFERENCE_IMPLEMENTATIONS = {}


def loop(function):
    """Register a reference implementation under the name of its query."""
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def _finite(value) -> bool:
    return value is not None and math.isfinite(value)


def _timed(bar) -> bool:
    return bar.epoch_s is not None and 0 <= bar.epoch_s < 4_102_444_800


def _epoch_day_to_date(day: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(day)


def _instant(epoch_s: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_s, datetime.timezone.utc)


def _group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _group_by_symbol(bars) -> dict:
    return _group_by(bars, lambda bar: bar.symbol)


def _moving_averages(
    values: list[float], end: int, short: int = 20, long: int = 50
) -> tuple[float, float]:
    return fmean(values[end - short + 1 : end + 1]), fmean(
        values[end - long + 1 : end + 1]
    )


def _daily_closes(bars) -> dict[str, dict[datetime.date, float]]:
    closes = defaultdict(dict)
    for bar in bars:
        if (
            bar.symbol is not None
            and _timed(bar)
            and _finite(bar.close_price)
            and bar.close_price > 0
        ):
            closes[bar.symbol][_epoch_day_to_date(bar.epoch_s // DAY)] = bar.close_price
    return {
        symbol: dict(sorted(close_by_date.items()))
        for symbol, close_by_date in closes.items()
    }


def _compute_signals(closes: dict) -> list[SimpleNamespace]:
    keys = list(closes)
    values = list(closes.values())
    signals = []
    for end in range(49, len(values)):
        ma_short, ma_long = _moving_averages(values, end)
        buy = is_buy(ma_short, ma_long)
        crossed = bool(signals) and buy != signals[-1].buy
        fields = {
            "close": values[end],
            "short": ma_short,
            "long": ma_long,
            "buy": buy,
            "crossed": crossed,
        }
        signals.append(SimpleNamespace(at=keys[end], **fields))
    return signals


def _calendar_moving_averages(closes: dict, date: datetime.date) -> list[float]:
    recent_closes = [closes.get(date - datetime.timedelta(age)) for age in range(50)]
    return [
        fmean(close for close in recent_closes[:days] if close is not None)
        for days in (20, 50)
    ]


def _quote_intervals(bars, max_duration: float, last_duration: int) -> list[tuple]:
    latest_per_tick = sorted({bar.tick: bar for bar in bars}.items())
    ends = [tick for tick, _ in latest_per_tick[1:]] + [
        latest_per_tick[-1][0] + last_duration
    ]
    return [
        (tick, min(end, tick + max_duration), bar)
        for (tick, bar), end in zip(latest_per_tick, ends)
    ]


class Tables:
    """Reads the tables in a data directory as row objects, sorted by each table's first column."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir

    def rows(self, name: str) -> list[SimpleNamespace]:
        """Return all rows of a table."""
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in table.sort_by(table.column_names[0]).to_pylist()
        ]

    def ticks(self, name: str = "tick_bars") -> list[SimpleNamespace]:
        """Return the bars of a table that have a non-null tick and a finite close."""
        return [
            bar
            for bar in self.rows(name)
            if bar.tick is not None and _finite(bar.close_price)
        ]

    @cached_property
    def closes(self) -> dict:
        """Daily closing prices, keyed by symbol and then by date."""
        return _daily_closes(self.rows("daily_bars"))

    @cached_property
    def signals(self) -> dict:
        """Daily signals for each symbol with enough history to fill the long window."""
        return {
            symbol: _compute_signals(closes)
            for symbol, closes in self.closes.items()
            if len(closes) >= 50
        }


@loop
def interval_join(tables):
    firm_intervals = _quote_intervals(tables.ticks("firm_ticks"), 50, 50)
    firm_index_by_tick = {
        tick: i
        for i, (start, end, _) in enumerate(firm_intervals)
        for tick in range(start, end)
    }
    for bars in _group_by_symbol(tables.ticks()).values():
        for start, end, bar in _quote_intervals(bars, 50, 50):
            for i in {
                firm_index_by_tick[tick]
                for tick in range(start, end)
                if tick in firm_index_by_tick
            }:
                firm_start, firm_end, firm_bar = firm_intervals[i]
                overlap = max(start, firm_start), min(end, firm_end)
                yield bar.seq, firm_bar.seq, bar.symbol, *overlap, bar.close_price, firm_bar.close_price


@loop
def interval_mean(tables):
    quotes = [
        quote
        for bars in _group_by_symbol(tables.ticks()).values()
        for quote in _quote_intervals(bars, math.inf, 1)
    ]
    for start, end in pairwise(
        sorted({tick for quote in quotes for tick in quote[:2]})
    ):
        if active_prices := [
            bar.close_price
            for valid_from, valid_to, bar in quotes
            if valid_from <= start < valid_to
        ]:
            yield start, end, len(active_prices), fmean(active_prices)


@loop
def hopping_assign(tables):
    for bar in filter(_timed, tables.rows("daily_bars")):
        for end in range(bar.epoch_s // DAY + 1, bar.epoch_s // DAY + 51):
            timestamps = map(_instant, (bar.epoch_s, (end - 50) * DAY, end * DAY))
            yield bar.seq, _epoch_day_to_date(
                end
            ), bar.symbol, *timestamps, bar.epoch_s > (end - 21) * DAY


@loop
def window_bounds(tables):
    days = {bar.epoch_s // DAY for bar in tables.rows("daily_bars") if _timed(bar)}
    for end in {day + offset for day in days for offset in range(1, 51)}:
        yield _epoch_day_to_date(end), *(
            _instant((end - lookback) * DAY) for lookback in (50, 21, 0)
        )


@loop
def resample_bars(tables):
    sorted_bars = sorted(tables.ticks(), key=lambda bar: bar.tick)
    for (symbol, bucket), bars in _group_by(
        sorted_bars, lambda bar: (bar.symbol, bar.tick // 60 * 60)
    ).items():
        prices = zip(*((bar.open_price, bar.high_price, bar.low_price) for bar in bars))
        opens, highs, lows = (
            list(filter(_finite, column)) or [None] for column in prices
        )
        volumes = [bar.volume for bar in bars if bar.volume is not None]
        volume = sum(volumes) if volumes and -(2**63) <= sum(volumes) < 2**63 else None
        yield symbol, bucket, len(bars), opens[0], max(highs), min(lows), bars[
            -1
        ].close_price, volume


@loop
def feed_quality_report(tables):
    for symbol, bars in _group_by_symbol(tables.rows("tick_bars")).items():
        ticks = [bar.tick for bar in bars if bar.tick is not None]
        ranges = [
            (bar.high_price, bar.low_price)
            for bar in bars
            if _finite(bar.high_price) and _finite(bar.low_price)
        ]
        yield (
            symbol,
            len(bars),
            len(bars) - len(ticks),
            sum(not _finite(bar.close_price) for bar in bars),
            sum(high < low for high, low in ranges),
            len(ticks) - len(set(ticks)),
            sum(
                tick < max_tick for tick, max_tick in zip(ticks, accumulate(ticks, max))
            ),
            sum(bar.tick is not None and _finite(bar.close_price) for bar in bars)
            >= 50,
        )


@loop
def feed_gaps(tables):
    valid_bars = [
        bar
        for bar in tables.rows("daily_bars")
        if _timed(bar) and _finite(bar.close_price)
    ]
    for symbol, bars in _group_by_symbol(valid_bars).items():
        for prev_day, next_day in pairwise(
            sorted({bar.epoch_s // DAY for bar in bars})
        ):
            if next_day - prev_day > 4:
                yield symbol, _epoch_day_to_date(prev_day), _epoch_day_to_date(
                    next_day
                ), next_day - prev_day


@loop
def disorder_impact(tables):
    for symbol, arrival_order in _group_by_symbol(tables.ticks()).items():
        event_order = sorted(arrival_order, key=lambda bar: bar.tick)
        arrival_flags, event_flags = (
            {
                signal.at: signal.buy
                for signal in _compute_signals(
                    {bar.seq: bar.close_price for bar in bars}
                )
            }
            for bars in (arrival_order, event_order)
        )
        changed = [
            arrival_flags[seq] != event_flags[seq]
            for seq in arrival_flags.keys() & event_flags.keys()
        ]
        if arrival_flags:
            yield symbol, sum(
                a is not b for a, b in zip(arrival_order, event_order)
            ), len(changed), sum(changed)


@loop
def window_pair_sweep(tables):
    for (symbol, bars), short, long in product(
        _group_by_symbol(tables.ticks()).items(), (5, 10, 20), (50, 100, 200)
    ):
        closes = [bar.close_price for bar in bars]
        if buys := [
            is_buy(*_moving_averages(closes, end, short, long))
            for end in range(long - 1, len(closes))
        ]:
            yield symbol, short, long, len(buys), sum(buys), sum(
                a != b for a, b in pairwise(buys)
            )


@loop
def crossover_costs(tables):
    for symbol, bars in _group_by_symbol(
        bar for bar in tables.ticks() if bar.close_price > 0
    ).items():
        entry_price, gross, net = None, [], []
        for signal in _compute_signals({bar.seq: bar.close_price for bar in bars}):
            if entry_price and not signal.buy:
                gross.append(signal.close / entry_price)
                net.append(
                    signal.close
                    * (1 - 0.001 / 2)
                    * (1 - 0.0005)
                    / (entry_price * (1 + 0.001 / 2) * (1 + 0.0005))
                )
            entry_price = (entry_price or signal.close) if signal.buy else None
        if gross:
            wins = (
                sum(growth > 1.000000001 for growth in growth_factors)
                for growth_factors in (gross, net)
            )
            means = geometric_mean(gross), geometric_mean(net)
            yield symbol, len(gross), *wins, *means, means[1] > 1.000000001


@loop
def watchlist_ratio_signal(tables):
    bars = _group_by_symbol(bar for bar in tables.ticks() if bar.close_price > 0)
    closes = {
        row.symbol: {bar.tick: bar.close_price for bar in bars[row.symbol]}
        for row in tables.rows("watchlist")
    }
    for a, b in combinations(sorted(closes, key=str.encode), 2):
        ratios = []
        for tick in sorted(closes[a].keys() & closes[b].keys()):
            ratios.append(closes[a][tick] / closes[b][tick])
            ma_short, ma_long = (
                fmean(ratios[-n:]) if len(ratios) >= n else None for n in (20, 50)
            )
            yield a, b, tick, ratios[-1], ma_short, ma_long, ma_long and is_buy(
                ma_short, ma_long
            )


@loop
def signal_restatement(tables):
    bars, published = tables.rows("daily_bars"), {}
    for delivery in sorted({bar.delivery for bar in bars}):
        for symbol, closes in _daily_closes(
            bar for bar in bars if bar.delivery <= delivery
        ).items():
            prev, curr = published.get(symbol, {}), {
                signal.at: signal.buy for signal in _compute_signals(closes)
            }
            published[symbol] = curr
            if curr:
                yield delivery, symbol, len(curr), len(curr) - len(prev), sum(
                    curr[date] != prev[date] for date in prev
                )


@loop
def top_trend_symbols(tables):
    ratios = [
        (s.at, symbol, s.short / s.long)
        for symbol, signals in tables.signals.items()
        for s in signals
    ]
    for date, uptrend_rows in _group_by(
        (row for row in ratios if row[2] > 1.000000001), lambda row: row[0]
    ).items():
        top_rows = sorted(
            uptrend_rows, key=lambda row: (-round(row[2], 9), row[1].encode())
        )[:10]
        yield from (
            (date, rank, symbol, ratio)
            for rank, (_, symbol, ratio) in enumerate(top_rows, 1)
        )


@loop
def comoving_symbol_groups(tables):
    groups = []
    for symbol, signals in tables.signals.items():
        crossovers = [(signal.at, signal.buy) for signal in signals if signal.crossed]
        members, ngrams = {symbol}, {
            tuple(crossovers[start : start + 4]) for start in range(len(crossovers) - 3)
        }
        for group in [group for group in groups if group[1] & ngrams]:
            groups.remove(group)
            members, ngrams = members | group[0], ngrams | group[1]
        groups.append((members, ngrams))
    return (
        (symbol, min(members, key=str.encode), len(members))
        for members, _ in groups
        for symbol in members
    )


@loop
def market_breadth(tables):
    for date, signals in _group_by(
        sum(tables.signals.values(), []), lambda signal: signal.at
    ).items():
        buy_count = sum(s.buy for s in signals)
        crossover_counts = Counter(s.buy for s in signals if s.crossed)
        yield date, len(signals), buy_count, buy_count / len(signals), crossover_counts[
            True
        ], crossover_counts[False]


@loop
def signal_equity_drawdown(tables):
    for symbol, signals in tables.signals.items():
        equity = [1.0]
        for prev, curr in pairwise(signals):
            equity.append(equity[-1] * (curr.close / prev.close if prev.buy else 1))
        min_peak_ratio = min(
            value / peak for value, peak in zip(equity, accumulate(equity, max))
        )
        days_held = sum(signal.buy for signal in signals[:-1])
        yield symbol, len(signals) - 1, days_held, equity[-1], signals[
            -1
        ].close / signals[0].close, min_peak_ratio


@loop
def portfolio_backtest(tables):
    periods = [
        (symbol, a, b)
        for symbol, signals in tables.signals.items()
        for a, b in pairwise(signals)
        if a.buy
    ]
    equity, peak, prev_holdings = 1.0, 0.0, {}
    for date in sorted({date for closes in tables.closes.values() for date in closes}):
        holdings = {
            symbol: b.close / a.close if b.at == date else 1.0
            for symbol, a, b in periods
            if a.at < date <= b.at
        }
        growth = fmean(holdings.values()) if holdings else 1.0
        equity *= growth
        peak = max(peak, equity)
        yield date, len(holdings), len(
            holdings.keys() - prev_holdings.keys()
        ), growth, equity, equity / peak
        prev_holdings = holdings


@loop
def signal_forward_returns(tables):
    growth_factors = defaultdict(list)
    for signals, horizon in product(tables.signals.values(), (1, 5, 20)):
        for curr, future in zip(signals, signals[horizon:]):
            growth_factors[horizon, curr.buy, curr.crossed].append(
                future.close / curr.close
            )
    for group_key, samples in growth_factors.items():
        yield *group_key, len(samples), sum(
            growth > 1 for growth in samples
        ), geometric_mean(samples)


@loop
def walk_forward_window_choice(tables):
    candidates = [(short, long) for long in (30, 40, 50) for short in (5, 10, 20)]
    for symbol, closes in tables.closes.items():
        dates = list(closes)
        values = list(closes.values())
        growth_by_quarter = {}
        for start, date in enumerate(dates[50:], 49):
            growth = growth_by_quarter.setdefault(
                date.year * 4 + (date.month - 1) // 3, dict.fromkeys(candidates, 1.0)
            )
            for lengths in candidates:
                growth[lengths] *= (
                    values[start + 1] / values[start]
                    if is_buy(*_moving_averages(values, start, *lengths))
                    else 1
                )
        for quarter, test in growth_by_quarter.items():
            if train := growth_by_quarter.get(quarter - 1):
                best = next(
                    lengths
                    for lengths in candidates
                    if not is_buy(max(train.values()), train[lengths])
                )
                yield symbol, datetime.date(
                    quarter // 4, quarter % 4 * 3 + 1, 1
                ), *best, train[best], test[best]


@loop
def signal_agreement(tables):
    for symbol, signals in tables.signals.items():
        counts = Counter(
            (
                signal.buy,
                is_buy(*_calendar_moving_averages(tables.closes[symbol], signal.at)),
            )
            for signal in signals
        )
        yield symbol, *(counts[pair] for pair in product((True, False), repeat=2))


@loop
def gap_filled_signal(tables):
    for symbol, closes in tables.closes.items():
        filled_closes = {
            date + datetime.timedelta(age): close
            for date, close in closes.items()
            for age in range(4)
        }
        for date, close in filled_closes.items():
            means = _calendar_moving_averages(filled_closes, date)
            yield symbol, date, close, date not in closes, *means, is_buy(*means)


@loop
def next_return_regression(tables):
    for symbol, signals in tables.signals.items():
        xs = [math.log(signal.short / signal.long) for signal in signals[:-1]]
        ys = [math.log(future.close / curr.close) for curr, future in pairwise(signals)]
        if len(xs) >= 30 and pstdev(xs) > 1e-6:
            slope, intercept = linear_regression(xs, ys)
            squared_errors = [(y - intercept - slope * x) ** 2 for x, y in zip(xs, ys)]
            yield symbol, len(xs), intercept, slope, math.sqrt(fmean(squared_errors))


@loop
def split_adjusted_signal(tables):
    actions = _group_by_symbol(
        action for action in tables.rows("corporate_actions") if action.effective_date
    )
    for symbol, closes in _daily_closes(tables.rows("unadjusted_bars")).items():
        adjusted = dict(closes)
        for effective_date, action in {
            action.effective_date: action for action in actions[symbol]
        }.items():
            prior_dates = [date for date in closes if date < effective_date]
            if 0 < len(prior_dates) < len(closes):
                prev_close = closes[prior_dates[-1]]
                dividend = (
                    action.dividend
                    if _finite(action.dividend) and 0 < action.dividend < prev_close
                    else 0
                )
                ratio = (
                    action.split_ratio
                    if _finite(action.split_ratio) and action.split_ratio > 0
                    else 1
                )
                adjusted |= {
                    date: adjusted[date] * (1 - dividend / prev_close) / ratio
                    for date in prior_dates
                }
        yield from (
            (symbol, s.at, closes[s.at], s.close, s.short, s.long, s.buy)
            for s in _compute_signals(adjusted)
        )
