"""Queries for signal analysis and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from meancross.analytics import backtests, estimates, periods, trades
from meancross.analytics.daily import get_daily_closes, daily_signals
from meancross.jobs.signals import run_portfolio
from meancross.operators.bars import filter_positive_closes, tick_closes
from meancross.operators.moving import row_signal
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.series import BY_ARRIVAL
from meancross.sources.tables import read_table, table_path


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the tick feed's row-based signal into round-trip trades with entry, exit and growth factor."""
    return trades.round_trips(
        filter_positive_closes(tick_closes(read_table(spark, data_dir, "tick_bars")))
    )


ROUND_TRIP_TRADES_SQL = f"""
SELECT min(seq) AS entry_seq, symbol, count(*) AS n_bars, first(close_price ORDER BY seq) AS entry_price,
       last(next_seq ORDER BY seq) AS exit_seq, last(next_close ORDER BY seq) AS exit_price,
       exit_price / entry_price AS growth
FROM (SELECT *, count(*) FILTER (NOT buy) OVER w AS run, lead(seq) OVER w AS next_seq,
             lead(close_price) OVER w AS next_close
      FROM {sql.row_signals(sql.POSITIVE_TICKS)} WINDOW w AS ({sql.PER_SYMBOL_BY_SEQ}))
WHERE buy GROUP BY symbol, run"""


def crossover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's round trips net of fees and spread, and flag whether they remain profitable."""
    return trades.net_of_costs(round_trip_trades(spark, data_dir))


CROSSOVER_COSTS_SQL = f"""
SELECT symbol, count(*) AS n_trips, count(*) FILTER (growth > 1.000000001) AS n_gross_wins,
       count(*) FILTER (net > 1.000000001) AS n_net_wins, exp(avg(ln(growth))) AS gross_growth,
       exp(avg(ln(net))) AS net_growth, net_growth > 1.000000001 AS survives
FROM (SELECT *, exit_price * (1 - 0.001 / 2) * (1 - 0.0005) / (entry_price * (1 + 0.001 / 2) * (1 + 0.0005)) AS net
      FROM ({ROUND_TRIP_TRADES_SQL}) WHERE exit_seq IS NOT NULL)
GROUP BY symbol"""


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily holdings, equity and drawdown for an equal-weight portfolio of symbols with a buy signal."""
    return run_portfolio(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "portfolio")
    )


PORTFOLIO_BACKTEST_SQL = f"""
WITH closes AS {sql.with_row_signal(sql.DAILY_CLOSES, sql.PER_SYMBOL_BY_DATE)},
days AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS day_no FROM closes GROUP BY bar_date),
steps AS (
    SELECT symbol, buy, bar_date AS since, lead(bar_date) OVER w AS until,
           lead(close_price) OVER w / close_price AS growth
    FROM closes WINDOW w AS ({sql.PER_SYMBOL_BY_DATE})),
holdings AS (
    SELECT day_no, IF(bar_date = until, growth, 1) AS growth,
           lag(day_no) OVER ({sql.PER_SYMBOL_BY_DATE}) IS DISTINCT FROM day_no - 1 AS entered
    FROM steps JOIN days ON since < bar_date AND bar_date <= until WHERE buy),
curve AS (
    SELECT bar_date, count(growth) AS n_held, count(*) FILTER (entered) AS n_entered,
           coalesce(avg(growth), 1) AS day_growth, exp(sum(ln(day_growth)) OVER (ORDER BY bar_date)) AS equity
    FROM days LEFT JOIN holdings USING (day_no) GROUP BY bar_date)
SELECT *, equity / max(equity) OVER (ORDER BY bar_date) AS peak_ratio FROM curve"""


def window_pair_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buy signals and crossovers per symbol for nine pairs of window lengths."""
    return trades.sweep_lengths(tick_closes(read_table(spark, data_dir, "tick_bars")))


def _window_pair_signals_sql(
    source: str, window_spec: str, long_lengths: tuple[int, ...]
) -> str:
    union_sql = " UNION ALL ".join(
        f"""SELECT *, {short} AS short_len, {long} AS long_len, row_number() OVER w AS row_no,
                   {sql.rolling_mean(short)} AS ma_short, {sql.rolling_mean(long)} AS ma_long
            FROM {source} WINDOW w AS ({window_spec})"""
        for short in (5, 10, 20)
        for long in long_lengths
    )
    return f"(SELECT *, {sql.BUY} AS buy FROM ({union_sql}))"


WINDOW_PAIR_SWEEP_SQL = f"""
SELECT symbol, short_len, long_len, count(*) AS n_signals, count(*) FILTER (buy) AS n_buy,
       count(*) FILTER (buy <> was_buy) AS n_flips
FROM (SELECT *, lag(buy) OVER (PARTITION BY symbol, short_len, long_len ORDER BY seq) AS was_buy
      FROM {_window_pair_signals_sql(sql.TICKS, sql.PER_SYMBOL_BY_SEQ, (50, 100, 200))} WHERE row_no >= long_len)
GROUP BY ALL"""


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-symbol percentiles of the short/long moving average ratio to measure signal strength."""
    bars = filter_positive_closes(tick_closes(read_table(spark, data_dir, "tick_bars")))
    return estimates.ratio_quantiles(row_signal(bars, BY_ARRIVAL))


def signal_equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's daily signal strategy with buy-and-hold and report its maximum drawdown."""
    return backtests.equity_summary(
        daily_signals(read_table(spark, data_dir, "daily_bars"))
    )


SIGNAL_EQUITY_DRAWDOWN_SQL = f"""
WITH steps AS (
    SELECT *, CASE WHEN lag(buy) OVER w THEN close_price / lag(close_price) OVER w END AS factor
    FROM {sql.DAILY_SIGNALS} WINDOW w AS ({sql.PER_SYMBOL_BY_DATE})),
curve AS (SELECT *, exp(sum(ln(coalesce(factor, 1))) OVER ({sql.PER_SYMBOL_BY_DATE})) AS equity FROM steps)
SELECT symbol, count(*) - 1 AS n_steps, count(factor) AS n_held, arg_max(equity, bar_date) AS final_equity,
       arg_max(close_price, bar_date) / arg_min(close_price, bar_date) AS hold_growth,
       min(equity / peak) AS worst_ratio
FROM (SELECT *, max(equity) OVER ({sql.PER_SYMBOL_BY_DATE}) AS peak FROM curve) GROUP BY symbol"""


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns over 1, 5 and 20 closes by daily signal type, across all symbols."""
    return backtests.forward_returns(
        daily_signals(read_table(spark, data_dir, "daily_bars"))
    )


SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH signals AS {sql.DAILY_SIGNALS}
SELECT horizon, this.buy, this.crossed, count(*) AS n_samples,
       count(*) FILTER (later.close_price > this.close_price) AS n_up,
       exp(avg(ln(later.close_price / this.close_price))) AS mean_growth
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM signals) this
JOIN signals later ON later.symbol = this.symbol AND later.row_no = this.row_no + horizon
GROUP BY ALL"""


def walk_forward_window_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best window lengths per quarter and evaluate them out of sample on the next quarter."""
    return backtests.walk_forward(
        get_daily_closes(read_table(spark, data_dir, "daily_bars"))
    )


WALK_FORWARD_WINDOW_CHOICE_SQL = f"""
WITH steps AS (
    SELECT *, lead(close_price) OVER by_date / close_price AS factor,
           CAST(date_trunc('quarter', lead(bar_date) OVER by_date) AS DATE) AS quarter_date
    FROM {sql.DAILY_CLOSES} WINDOW by_date AS ({sql.PER_SYMBOL_BY_DATE})),
quarters AS (
    SELECT symbol, quarter_date, short_len, long_len, product(CASE WHEN buy THEN factor ELSE 1 END) AS growth
    FROM {_window_pair_signals_sql("steps", sql.PER_SYMBOL_BY_DATE, (30, 40, 50))}
    WHERE row_no >= 50 AND factor IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT symbol, test.quarter_date, short_len, long_len, train.growth AS train_growth, test.growth AS test_growth,
           max(train.growth) OVER (PARTITION BY symbol, test.quarter_date) AS best
    FROM quarters test JOIN quarters train USING (symbol, short_len, long_len)
    WHERE train.quarter_date + INTERVAL 3 MONTH = test.quarter_date)
SELECT * EXCLUDE (best) FROM scored WHERE NOT {sql.exceeds("best", "train_growth")}
QUALIFY row_number() OVER (PARTITION BY symbol, quarter_date ORDER BY long_len, short_len) = 1"""


def signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the row-based and calendar-based signals agree for each symbol."""
    return periods.period_agreement(
        get_daily_closes(read_table(spark, data_dir, "daily_bars"))
    )


def _calendar_mean_sql(days: int) -> str:
    return f"avg(close_price) OVER ({sql.PER_SYMBOL_BY_DATE} RANGE INTERVAL {days - 1} DAY PRECEDING)"


SIGNAL_AGREEMENT_SQL = f"""
WITH closes AS (
    SELECT *, {_calendar_mean_sql(20)} AS days_short, {_calendar_mean_sql(50)} AS days_long FROM {sql.DAILY_CLOSES})
SELECT symbol, count(*) FILTER (buy AND by_days) AS n_both, count(*) FILTER (buy AND NOT by_days) AS n_rows_only,
       count(*) FILTER (NOT buy AND by_days) AS n_days_only, count(*) FILTER (NOT buy AND NOT by_days) AS n_neither
FROM (SELECT *, {sql.exceeds("days_short", "days_long")} AS by_days
      FROM {sql.row_signals("closes", sql.PER_SYMBOL_BY_DATE)})
GROUP BY symbol"""


def gap_filled_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily signal with closes forward-filled over weekends and holidays to weight all days equally."""
    return periods.forward_filled_signal(
        get_daily_closes(read_table(spark, data_dir, "daily_bars"))
    )


GAP_FILLED_SIGNAL_SQL = f"""
WITH filled AS (
    SELECT symbol, day AS bar_date, arg_min(close_price, age) AS close_price, min(age) > 0 AS carried
    FROM (SELECT *, bar_date + age AS day FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM {sql.DAILY_CLOSES}))
    GROUP BY symbol, day)
SELECT *, {sql.BUY} AS buy
FROM (SELECT *, {_calendar_mean_sql(20)} AS ma_short, {_calendar_mean_sql(50)} AS ma_long FROM filled)"""
