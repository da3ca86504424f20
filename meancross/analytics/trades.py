"""Trades, buy periods and window-length sweeps derived from the buy signal on a tick feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from meancross.functions.prices import TIE_TOLERANCE
from meancross.operators.keys import estimate_num_partitions
from meancross.operators.lifetimes import lifetime_signal, merge_touching
from meancross.operators.moving import (
    candidate_buy_flag,
    candidate_mean_lengths,
    with_means,
    with_signal,
)
from meancross.operators.segments import ROW_NO, with_window_columns
from meancross.scratch import materialize
from meancross.series import BY_ARRIVAL, DEFAULT_LENGTHS, PER_SYMBOL, Lengths, Series

DEFAULT_FEE, DEFAULT_SPREAD = 0.0005, 0.001
SWEEP_CANDIDATES = tuple(
    Lengths(short, long) for short in (5, 10, 20) for long in (50, 100, 200)
)


def round_trips(
    bars: DataFrame, series: Series = BY_ARRIVAL, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return one trade per run of consecutive buy signals, entering on its first bar and exiting on the bar after it.

    Closes must be positive. Open trades have null exit columns and null `growth`.
    """

    def with_next_boundary(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "next", F.lead(F.struct("bar_no", "seq", "close_price", "buy")).over(window)
        )

    boundaries = materialize(_find_trade_boundaries(bars, series, lengths))
    entries = with_window_columns(
        boundaries, Series(series.keys, ("bar_no",)), with_next_boundary, after=1
    ).filter("enters")
    has_exit = F.col("next.buy").eqNullSafe(False)
    last_held_bar = F.when(has_exit, F.col("next.bar_no") - 1).otherwise(
        F.coalesce("next.bar_no", "bar_no")
    )
    exit_price = F.when(has_exit, F.col("next.close_price"))
    return entries.select(
        F.col("seq").alias("entry_seq"),
        *series.keys,
        (last_held_bar - F.col("bar_no") + 1).alias("n_bars"),
        F.col("close_price").alias("entry_price"),
        F.when(has_exit, F.col("next.seq")).alias("exit_seq"),
        exit_price.alias("exit_price"),
        (exit_price / F.col("close_price")).alias("growth"),
    )


def net_of_costs(
    trades: DataFrame,
    fee: float = DEFAULT_FEE,
    spread: float = DEFAULT_SPREAD,
    keys: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Compute win counts and geometric mean growth of closed `round_trips` per key, gross and net of costs.

    Entry and exit each incur half the `spread` and then the `fee`, both expressed as fractions of the price.
    """
    if not (0 <= fee < 1 and 0 <= spread < 2):
        raise ValueError(f"need 0 <= fee < 1 and 0 <= spread < 2, got {fee}, {spread}")
    net_factor = (1 - spread / 2) * (1 - fee) / ((1 + spread / 2) * (1 + fee))
    growth = F.col("growth")
    break_even = 1 + TIE_TOLERANCE
    return (
        trades.filter(growth.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(growth > break_even).alias("n_gross_wins"),
            F.count_if(growth * net_factor > break_even).alias("n_net_wins"),
            F.exp(F.avg(F.log(growth))).alias("gross_growth"),
        )
        .withColumn("net_growth", F.col("gross_growth") * net_factor)
        .withColumn("survives", F.col("net_growth") > break_even)
    )


def _find_trade_boundaries(
    bars: DataFrame, series: Series, lengths: Lengths
) -> DataFrame:
    """Return trade entry and exit bars, plus the last bar of any series with an open trade."""

    def with_boundary_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        was_buy = F.lag("buy").over(window).eqNullSafe(True)
        is_last = F.lead(ROW_NO).over(window).isNull()
        return with_signal(df, window, lengths).withColumns(
            {"was_buy": was_buy, "is_last": is_last}
        )

    is_buy, was_buy = F.col("buy"), F.col("was_buy")
    return (
        with_window_columns(
            bars, series, with_boundary_flags, before=lengths.long, after=1
        )
        .filter((is_buy != was_buy) | (is_buy & F.col("is_last")))
        .withColumns({"bar_no": F.col(ROW_NO), "enters": is_buy & ~was_buy})
        .select(*series.keys, "bar_no", "seq", "close_price", "buy", "enters")
    )


def buy_periods(
    bars: DataFrame,
    keys: Sequence[str] = PER_SYMBOL,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Merge adjacent tick intervals where the lifetime signal is buy, keeping the peak `ma_short` of each period."""
    num_partitions = estimate_num_partitions(bars)
    buy_intervals = (
        lifetime_signal(bars, keys, lengths, tasks=num_partitions)
        .filter("buy")
        .withColumnRenamed("ma_short", "peak_ma_short")
    )
    return merge_touching(buy_intervals, keys, "peak_ma_short", num_partitions)


def sweep_lengths(
    bars: DataFrame,
    series: Series = BY_ARRIVAL,
    candidates: Sequence[Lengths] = SWEEP_CANDIDATES,
) -> DataFrame:
    """Count signals, buys and flips per series and candidate. All candidates share a single sort."""
    mean_lengths = candidate_mean_lengths(candidates)
    flag_cols = {
        lengths: f"buy_{lengths.short}_{lengths.long}" for lengths in candidates
    }

    def with_buy_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            with_means(df, window, mean_lengths)
            .withColumns(
                {
                    flag: candidate_buy_flag(lengths)
                    for lengths, flag in flag_cols.items()
                }
            )
            .withColumns(
                {f"was_{flag}": F.lag(flag).over(window) for flag in flag_cols.values()}
            )
        )

    def aggregate_counts(lengths: Lengths, flag: str) -> Column:
        return F.struct(
            F.lit(lengths.short).alias("short_len"),
            F.lit(lengths.long).alias("long_len"),
            F.count(flag).alias("n_signals"),
            F.count_if(flag).alias("n_buy"),
            F.count_if(F.col(flag) != F.col(f"was_{flag}")).alias("n_flips"),
        )

    return (
        with_window_columns(
            bars, series, with_buy_flags, before=max(mean_lengths.values())
        )
        .groupBy(*series.keys)
        .agg(
            F.array(
                *(
                    aggregate_counts(lengths, flag)
                    for lengths, flag in flag_cols.items()
                )
            ).alias("counts")
        )
        .select(*series.keys, F.inline("counts"))
        .filter(F.col("n_signals") > 0)
    )
