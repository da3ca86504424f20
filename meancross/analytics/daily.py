"""Daily closes per symbol and the row signal computed over them.

Bars are aggregated to daily closes before any window function runs. This leaves each symbol at most one row per day
from 1970 to 2099, fewer than 48,000 in total, so a window partitioned by symbol is safe even on a heavily skewed feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meancross.functions.times import utc_date
from meancross.operators.bars import filter_positive_closes, usable_days
from meancross.operators.keys import repartition_by_keys
from meancross.operators.moving import with_signal
from meancross.operators.segments import ROW_NO
from meancross.series import DEFAULT_LENGTHS, PER_SYMBOL, Lengths


def by_date(keys: Sequence[str] = PER_SYMBOL) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `bar_date`."""
    return Window.partitionBy(*keys).orderBy("bar_date")


def get_daily_closes(bars: DataFrame, keys: Sequence[str] = PER_SYMBOL) -> DataFrame:
    """Return `close_price` and `seq` of the last positive close to arrive for each non-null symbol and `bar_date`."""
    return repartition_by_keys(
        get_latest_daily_records(get_daily_close_candidates(bars), keys), PER_SYMBOL
    )


def get_daily_close_candidates(bars: DataFrame) -> DataFrame:
    """Filter to valid bars with a non-null symbol and a positive close, and add `bar_date`."""
    valid_bars = filter_positive_closes(usable_days(bars)).filter(
        F.col("symbol").isNotNull()
    )
    return valid_bars.withColumn("bar_date", utc_date("epoch_s"))


def get_latest_daily_records(
    closes: DataFrame,
    keys: Sequence[str] = PER_SYMBOL,
    values: Sequence[str] = ("close_price",),
) -> DataFrame:
    """Deduplicate by `keys` and `bar_date`, keeping the `values` and `seq` of the last row to arrive."""
    latest_values = [F.max_by(name, "seq").alias(name) for name in values]
    return closes.groupBy(*keys, "bar_date").agg(
        *latest_values, F.max("seq").alias("seq")
    )


def with_row_number(closes: DataFrame, keys: Sequence[str] = PER_SYMBOL) -> DataFrame:
    """Add `row_no`, numbering each symbol's daily closes in date order."""
    return closes.withColumn(ROW_NO, F.row_number().over(by_date(keys)))


def with_daily_signal(
    closes: DataFrame, lengths: Lengths = DEFAULT_LENGTHS, value: str = "close_price"
) -> DataFrame:
    """Add `row_no`, both moving averages and `buy` to daily closes. The signal is null during warm-up."""
    return with_signal(with_row_number(closes), by_date(), lengths, value)


def daily_signals(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Compute the row signal over each symbol's daily closes, starting at its first full long window."""
    return with_daily_signal(get_daily_closes(bars), lengths).filter(
        F.col(ROW_NO) >= lengths.long
    )


def crossed() -> Column:
    """Flag daily signals where `buy` changed since the previous close. A symbol's first signal is not a crossover."""
    return F.coalesce(F.col("buy") != F.lag("buy").over(by_date()), F.lit(False))


def lead_close(offset: int = 1) -> Column:
    """Return the symbol's close `offset` rows ahead, or null if there is no such row."""
    return F.lead("close_price", offset).over(by_date())
