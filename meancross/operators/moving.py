"""Moving means and signals over row-based windows.

Every function keeps the input columns and adds `row_no`, the 1-based row number within the series.
The averaged column must be finite; `meancross.operators.bars` filters for such rows.
"""

import math
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from meancross.functions.prices import buy_flag, exceeds
from meancross.operators.segments import ROW_NO, with_window_columns
from meancross.operators.sums import RADIX, TrailingSum, with_trailing_sums
from meancross.series import DEFAULT_LENGTHS, Lengths, Series, require_positive

SIGNAL_COLUMNS = ("ma_short", "ma_long", "buy")


def with_means(
    rows: DataFrame,
    window: WindowSpec,
    lengths: Mapping[str, int],
    value: str = "close_price",
) -> DataFrame:
    """Add a moving mean for each entry in `lengths`, null until its window is full. Requires `row_no`."""
    sums_df = with_trailing_sums(
        rows, window, {name: TrailingSum(value, n) for name, n in lengths.items()}
    )
    return sums_df.withColumns(
        {
            name: F.when(F.col(ROW_NO) >= n, F.col(name) / n)
            for name, n in lengths.items()
        }
    )


def with_signal(
    rows: DataFrame,
    window: WindowSpec,
    lengths: Lengths = DEFAULT_LENGTHS,
    value: str = "close_price",
) -> DataFrame:
    """Add `ma_short`, `ma_long` and `buy`, null during the warm-up period. Requires `row_no`."""
    means_df = with_means(
        rows, window, {"ma_short": lengths.short, "ma_long": lengths.long}, value
    )
    return means_df.withColumn("buy", buy_flag())


def candidate_mean_lengths(candidates: Iterable[Lengths]) -> dict[str, int]:
    """Build the `lengths` mapping for `with_means` from candidate pairs, deduplicating shared lengths."""
    return {
        f"ma_{length}": length
        for lengths in candidates
        for length in (lengths.short, lengths.long)
    }


def candidate_buy_flag(lengths: Lengths) -> Column:
    """Return the buy flag for one pair of lengths, using the columns named by `candidate_mean_lengths`."""
    return exceeds(f"ma_{lengths.short}", f"ma_{lengths.long}")


def moving_means(
    bars: DataFrame,
    series: Series,
    lengths: Mapping[str, int],
    value: str = "close_price",
) -> DataFrame:
    """Compute several moving means with a single shuffle and sort. Means are null during warm-up."""
    require_positive(**lengths)
    add_means = partial(with_means, lengths=lengths, value=value)
    return with_window_columns(
        bars, series, add_means, before=max(lengths.values()) - 1
    )


def sliding_mean(bars: DataFrame, series: Series, length: int) -> DataFrame:
    """Return the last bar of each full window of `length` bars, with the window's `mean_close`."""
    return moving_means(bars, series, {"mean_close": length}).filter(
        F.col(ROW_NO) >= length
    )


def row_signal(
    bars: DataFrame,
    series: Series,
    lengths: Lengths = DEFAULT_LENGTHS,
    value: str = "close_price",
    keep_warm_up: bool = False,
) -> DataFrame:
    """Flag rows where the short moving mean is above the long moving mean.

    Rows before the first full long window are dropped, or kept with a null flag if `keep_warm_up` is set.
    """
    add_signal = partial(with_signal, lengths=lengths, value=value)
    signals_df = with_window_columns(bars, series, add_signal, before=lengths.long - 1)
    return (
        signals_df if keep_warm_up else signals_df.filter(F.col(ROW_NO) >= lengths.long)
    )


def detect_crossovers(
    bars: DataFrame, series: Series, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return bars where the row signal changes, with `direction` up or down. The first signal is not a crossover."""

    def add_signal_with_lag(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return with_signal(rows, window, lengths).withColumn(
            "_was_buy", F.lag("buy").over(window)
        )

    return (
        with_window_columns(bars, series, add_signal_with_lag, before=lengths.long)
        .filter(F.col("buy") != F.col("_was_buy"))
        .withColumn("direction", F.when(F.col("buy"), "up").otherwise("down"))
        .drop("_was_buy")
    )


def volume_weighted_signal(
    bars: DataFrame, series: Series, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute the row signal from volume-weighted moving means.

    Bars with null or negative volume get zero weight but count toward the length. Zero total weight gives a null mean.
    """
    weight = F.greatest("volume", F.lit(0)).cast("double")
    sum_specs = {
        "_short_value": TrailingSum("_value", lengths.short),
        "_short_weight": TrailingSum("_weight", lengths.short),
        "_long_value": TrailingSum("_value", lengths.long),
        "_long_weight": TrailingSum("_weight", lengths.long),
    }

    def add_weighted_sums(rows: DataFrame, window: WindowSpec) -> DataFrame:
        weighted_df = rows.withColumns(
            {"_weight": weight, "_value": weight * F.col("close_price")}
        )
        return with_trailing_sums(weighted_df, window, sum_specs)

    return (
        with_window_columns(bars, series, add_weighted_sums, before=lengths.long - 1)
        .filter(F.col(ROW_NO) >= lengths.long)
        .withColumn("ma_short", F.try_divide("_short_value", "_short_weight"))
        .withColumn("ma_long", F.try_divide("_long_value", "_long_weight"))
        .withColumn("buy", buy_flag())
        .drop("_weight", "_value", *sum_specs)
    )


def exponential_signal(
    bars: DataFrame, series: Series, spans: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute the row signal from exponential moving averages (EMAs) with smoothing factor `2 / (span + 1)`.

    The recurrence unrolls into a sum with geometrically decaying weights. The sum is truncated once the
    weights underflow to zero as doubles, so long series split across tasks like any other row window.
    """
    alphas = {"ma_short": 2 / (spans.short + 1), "ma_long": 2 / (spans.long + 1)}
    specs = {
        name: TrailingSum(f"_{name}_step", _decay_horizon_rows(1 - alpha), 1 - alpha)
        for name, alpha in alphas.items()
    }
    close = F.col("close_price")
    # Both EMAs are seeded with the first close, so it gets full weight.
    terms = {
        specs[name].column: F.when(F.col(ROW_NO) == 1, close).otherwise(close * alpha)
        for name, alpha in alphas.items()
    }

    def add_emas(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return with_trailing_sums(rows.withColumns(terms), window, specs).drop(*terms)

    means_df = with_window_columns(
        bars, series, add_emas, before=specs["ma_long"].length - 1
    )
    return means_df.filter(F.col(ROW_NO) >= spans.long).withColumn("buy", buy_flag())


def _decay_horizon_rows(decay: float) -> int:
    """Return the row count `n` beyond which `decay ** n` underflows to zero, rounded up to one significant digit."""
    if decay == 0:
        return 1
    rows = math.log(math.ulp(0.0), decay) + 1
    magnitude = RADIX ** int(math.log(rows, RADIX))
    return math.ceil(rows / magnitude) * magnitude


def rolling_bands(
    bars: DataFrame, series: Series, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute each full window's mean, min, max and Bollinger Bands at `num_stddevs` population standard deviations."""
    require_positive(length=length)
    agg_funcs = {
        "mean_close": F.avg,
        "_deviation": F.stddev_pop,
        "min_close": F.min,
        "max_close": F.max,
    }

    def add_rolling_stats(rows: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - length, 0)
        return rows.withColumns(
            {
                name: agg_func("close_price").over(frame)
                for name, agg_func in agg_funcs.items()
            }
        )

    half_width = num_stddevs * F.col("_deviation")
    return (
        with_window_columns(bars, series, add_rolling_stats, before=length - 1)
        .filter(F.col(ROW_NO) >= length)
        .withColumns(
            {
                "lower_band": F.col("mean_close") - half_width,
                "upper_band": F.col("mean_close") + half_width,
            }
        )
        .drop("_deviation")
    )


def interleaved_means(
    bars: DataFrame, series: Series, branches: Mapping[str, int]
) -> DataFrame:
    """Merge the outputs of several sliding means into one numbered stream per series.

    Each branch emits `mean_close` at every bar that completes its window. `item_no` numbers a series'
    output rows from 1, ordered by bar and then by position in `branches`. It is derived from the bar's
    row number, so the merge needs no second sort.
    """
    means_df = moving_means(
        bars, series, {f"_mean{index}": n for index, n in enumerate(branches.values())}
    )
    row_no = F.col(ROW_NO)
    item_no = sum(F.greatest(row_no - length, F.lit(0)) for length in branches.values())
    branch_structs = []
    for index, (branch, length) in enumerate(branches.items()):
        item_no += (row_no >= length).cast("long")
        mean = F.col(f"_mean{index}")
        branch_structs.append(
            F.struct(
                F.lit(branch).alias("branch"),
                item_no.alias("item_no"),
                mean.alias("mean_close"),
            )
        )
    merged_df = means_df.select(
        *bars.columns, ROW_NO, F.inline(F.array(*branch_structs))
    )
    return merged_df.filter(F.col("mean_close").isNotNull())
