"""Daily signals over calendar-day windows, and their agreement with row-based windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, with_daily_signal
from meancross.functions.prices import buy_flag, exceeds
from meancross.operators.bars import drop_null_signals
from meancross.series import DEFAULT_LENGTHS, Lengths


def calendar_moving_average(days: int) -> Column:
    """Average a symbol's daily closes over the trailing `days` calendar days, including the current day."""
    date_window = Window.partitionBy("symbol").orderBy(F.unix_date("bar_date"))
    return F.avg("close_price").over(date_window.rangeBetween(1 - days, 0))


def forward_filled_signal(
    closes: DataFrame, lengths: Lengths = DEFAULT_LENGTHS, max_fill_days: int = 3
) -> DataFrame:
    """Forward-fill each daily close for up to `max_fill_days` missing days, then compute the calendar-day signal."""
    days_to_next = F.datediff(F.lead("bar_date").over(by_date()), "bar_date")
    filled = (
        closes.withColumn("_last_age", F.least(days_to_next - 1, F.lit(max_fill_days)))
        .withColumn("_age", F.explode(F.sequence(F.lit(0), "_last_age")))
        .withColumns(
            {"bar_date": F.date_add("bar_date", "_age"), "carried": F.col("_age") > 0}
        )
        .select("symbol", "bar_date", "close_price", "carried")
    )
    ma_cols = {
        "ma_short": calendar_moving_average(lengths.short),
        "ma_long": calendar_moving_average(lengths.long),
    }
    return filled.withColumns(ma_cols).withColumn("buy", buy_flag())


def period_agreement(
    closes: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Count each symbol's closes that signal buy with row windows only, calendar windows only, both or neither."""
    day_buy = exceeds(
        calendar_moving_average(lengths.short), calendar_moving_average(lengths.long)
    )
    signals = drop_null_signals(
        with_daily_signal(closes, lengths).withColumn("day_buy", day_buy)
    )
    is_row_buy = F.col("buy")
    is_day_buy = F.col("day_buy")
    return signals.groupBy("symbol").agg(
        F.count_if(is_row_buy & is_day_buy).alias("n_both"),
        F.count_if(is_row_buy & ~is_day_buy).alias("n_rows_only"),
        F.count_if(~is_row_buy & is_day_buy).alias("n_days_only"),
        F.count_if(~is_row_buy & ~is_day_buy).alias("n_neither"),
    )
