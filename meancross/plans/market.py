"""Market-wide queries across symbols."""

from pyspark.sql import DataFrame, SparkSession

from meancross.analytics import estimates, market
from meancross.analytics.daily import daily_signals
from meancross.operators.bars import filter_positive_closes, tick_closes, usable_days
from meancross.plans import sql_parts as sql
from meancross.sources.tables import read_table


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of symbols with a buy signal and the counts of upward and downward crossovers."""
    return market.breadth(daily_signals(read_table(spark, data_dir, "daily_bars")))


MARKET_BREADTH_SQL = f"""
SELECT bar_date, count(*) AS n_symbols, count(*) FILTER (buy) AS n_buy, n_buy / n_symbols AS buy_share,
       count(*) FILTER (crossed AND buy) AS n_cross_up, count(*) FILTER (crossed AND NOT buy) AS n_cross_down
FROM {sql.DAILY_SIGNALS} GROUP BY bar_date"""


def top_trend_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten uptrending symbols per day, ranked by short/long moving average ratio."""
    return market.strongest_trends(
        daily_signals(read_table(spark, data_dir, "daily_bars"))
    )


TOP_TREND_SYMBOLS_SQL = f"""
SELECT bar_date,
       CAST(row_number() OVER (PARTITION BY bar_date ORDER BY round(ma_ratio, 9) DESC, symbol) AS INTEGER) AS place,
       symbol, ma_ratio
FROM (SELECT *, ma_short / ma_long AS ma_ratio FROM {sql.DAILY_SIGNALS})
WHERE ma_ratio > 1.000000001 QUALIFY place <= 10"""


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with crossovers on the same days to avoid double-counting correlated positions."""
    return market.comoving_groups(
        daily_signals(read_table(spark, data_dir, "daily_bars"))
    )


COMOVING_SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE signals AS {sql.DAILY_SIGNALS},
patterns AS (
    SELECT symbol, list(concat(bar_date, buy)) OVER ({sql.PER_SYMBOL_BY_DATE} ROWS 3 PRECEDING) AS pattern
    FROM signals WHERE crossed QUALIFY len(pattern) = 4),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM signals
    UNION
    SELECT reached.symbol, b.symbol FROM reached JOIN patterns a ON a.symbol = other JOIN patterns b USING (pattern))
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol"""


def watchlist_ratio_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-based signal on the price ratio of each watchlist pair to compare relative strength."""
    bars = filter_positive_closes(tick_closes(read_table(spark, data_dir, "tick_bars")))
    return market.ratio_signals(bars, read_table(spark, data_dir, "watchlist"))


WATCHLIST_RATIO_SIGNAL_SQL = f"""
WITH closes AS (
    SELECT symbol, tick, arg_max(close_price, seq) AS close_price
    FROM {sql.POSITIVE_TICKS} JOIN watchlist USING (symbol) GROUP BY ALL),
ratios AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, tick, a.close_price / b.close_price AS price_ratio
    FROM closes a JOIN closes b USING (tick) WHERE a.symbol < b.symbol)
SELECT * EXCLUDE (row_no)
FROM {sql.with_row_signal("ratios", "PARTITION BY symbol_a, symbol_b ORDER BY tick", "price_ratio")}"""


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol count in each day's long and short calendar windows."""
    return estimates.active_symbols(
        usable_days(read_table(spark, data_dir, "daily_bars"))
    )


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide percentiles of traded value per 50-day window, for setting a liquidity threshold."""
    return estimates.traded_value_quantiles(
        usable_days(read_table(spark, data_dir, "daily_bars"))
    )
