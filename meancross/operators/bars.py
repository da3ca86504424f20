"""Filter bars for signal computation and resample them to coarser intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.functions.prices import finite_or_null, is_finite
from meancross.functions.times import floor_to, is_epoch_seconds
from meancross.series import PER_SYMBOL, require_positive


def filter_valid_ticks(bars: DataFrame, time: str = "tick") -> DataFrame:
    """Keep bars with a non-null integer time and a finite close."""
    return bars.filter(F.col(time).isNotNull() & is_finite("close_price"))


def usable_days(bars: DataFrame) -> DataFrame:
    """Keep bars with a plausible epoch-second timestamp and a finite close."""
    return bars.filter(is_epoch_seconds("epoch_s") & is_finite("close_price"))


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, as required for ratios and logarithms."""
    return bars.filter(F.col("close_price") > 0)


def tick_closes(bars: DataFrame) -> DataFrame:
    """Select the signal input columns from valid tick bars."""
    return filter_valid_ticks(bars).select("seq", "symbol", "tick", "close_price")


def select_epoch_closes(bars: DataFrame) -> DataFrame:
    """Select the signal input columns from valid epoch-second bars."""
    return usable_days(bars).select("seq", "symbol", "epoch_s", "close_price")


def drop_null_signals(signals: DataFrame) -> DataFrame:
    """Drop signals whose `buy` is null because the window was incomplete or empty."""
    return signals.filter(F.col("buy").isNotNull())


def resample(
    bars: DataFrame, ticks: int, keys: Sequence[str] = PER_SYMBOL
) -> DataFrame:
    """Aggregate valid tick bars into one OHLCV bar per key and bucket of `ticks` ticks.

    Open and close are chosen by tick, with ties broken by arrival order. Non-finite prices are ignored,
    and a total volume that overflows 64 bits becomes null.
    """
    require_positive(ticks=ticks)
    order_key = F.struct("tick", "seq")
    return bars.groupBy(*keys, floor_to("tick", ticks).alias("bucket_tick")).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open_price", F.when(is_finite("open_price"), order_key)).alias(
            "open_price"
        ),
        F.max(finite_or_null("high_price")).alias("high_price"),
        F.min(finite_or_null("low_price")).alias("low_price"),
        F.max_by("close_price", order_key).alias("close_price"),
        F.sum(F.col("volume").cast("decimal(20, 0)")).try_cast("long").alias("volume"),
    )
