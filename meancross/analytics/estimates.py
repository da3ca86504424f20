"""Approximate quantiles and distinct counts using mergeable sketches, so only summaries are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.functions.times import DAY_SECONDS, floor_to
from meancross.operators.calendar import assign_daily_windows
from meancross.operators.disorder import with_lateness
from meancross.series import DEFAULT_LENGTHS, WHOLE_FEED, Lengths

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
RATIO_ACCURACY = 1_000
LATENESS_ACCURACY = 10_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# KLL sketch size (items per level). Keeps the rank error below 0.2% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000


def ratio_quantiles(
    signals: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Return the signal count and approximate percentiles of `ma_short / ma_long` (`p05`, `p50`, ...) per symbol."""
    quantiles = F.percentile_approx(
        F.col("ma_short") / F.col("ma_long"),
        _percents_to_fractions(percentiles),
        RATIO_ACCURACY,
    )
    summary = signals.groupBy("symbol").agg(
        F.count("*").alias("n_signals"), quantiles.alias("quantiles")
    )
    return summary.select("symbol", "n_signals", *_percentile_columns(percentiles))


def lateness_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return one row per percentile of lateness, in ticks, over a feed's late bars. Empty if no bars are late."""
    bars_with_tick = bars.filter(F.col("tick").isNotNull()).select("seq", "tick")
    late_bars = with_lateness(bars_with_tick, WHOLE_FEED).filter(F.col("lateness") > 0)
    summary = late_bars.agg(
        F.count("*").alias("n_late"),
        F.max("lateness").alias("max_lateness"),
        F.percentile_approx(
            "lateness", _percents_to_fractions(percentiles), LATENESS_ACCURACY
        ).alias("quantiles"),
    )
    exploded = summary.select(
        "n_late", "max_lateness", F.posexplode("quantiles").alias("index", "lateness")
    )
    return exploded.select(
        F.get(F.lit(list(percentiles)), "index").alias("pct"),
        "n_late",
        "max_lateness",
        "lateness",
    )


def active_symbols(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Return each daily window's bar count and approximate distinct symbol counts for its long and short periods."""
    # Window assignment only distinguishes midnight from the rest of the day, so bucket all later times at 00:00:01.
    time_bucket = F.least("epoch_s", floor_to("epoch_s", DAY_SECONDS) + 1)
    # Hash the symbol first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), DISTINCT_SKETCH_BITS)
    daily_sketches = (
        bars.filter(F.col("symbol").isNotNull())
        .groupBy(time_bucket.alias("epoch_s"))
        .agg(F.count("*").alias("n"), sketch.alias("symbols"))
    )

    def estimate_distinct(sketches: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketches))

    return (
        assign_daily_windows(daily_sketches, lengths)
        .groupBy("result_date")
        .agg(
            F.sum("n").alias("n_bars"),
            estimate_distinct(F.col("symbols")).alias("long_symbols"),
            estimate_distinct(F.when(F.col("in_short"), F.col("symbols"))).alias(
                "short_symbols"
            ),
        )
    )


def traded_value_quantiles(
    bars: DataFrame,
    lengths: Lengths = DEFAULT_LENGTHS,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Count traded bars and estimate percentiles of close times volume per daily window, across all symbols."""
    sketch = F.kll_sketch_agg_double(
        F.col("close_price") * F.col("volume"), QUANTILE_SKETCH_SIZE
    )
    daily_sketches = (
        bars.filter((F.col("close_price") > 0) & (F.col("volume") > 0))
        .groupBy(floor_to("epoch_s", DAY_SECONDS).alias("epoch_s"))
        .agg(F.count("*").alias("n"), sketch.alias("values"))
    )
    merged_sketch = F.kll_merge_agg_double("values", QUANTILE_SKETCH_SIZE)
    return (
        assign_daily_windows(daily_sketches, lengths)
        .groupBy("result_date")
        .agg(F.sum("n").alias("n_bars"), merged_sketch.alias("values"))
        .withColumn(
            "quantiles",
            F.kll_sketch_get_quantile_double(
                "values", _percents_to_fractions(percentiles)
            ),
        )
        .select("result_date", "n_bars", *_percentile_columns(percentiles))
    )


def _percents_to_fractions(percentiles: Sequence[int]) -> Column:
    return F.lit([percentile / 100 for percentile in percentiles])


def _percentile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        F.col("quantiles")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
