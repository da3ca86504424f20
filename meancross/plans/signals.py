"""End-to-end signal jobs run on the tables in a data directory. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from meancross.jobs import signals as jobs
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.sources.tables import table_path


def signal_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ticks whose 20-row moving average close exceeds the 50-row average, per symbol in arrival order."""
    return jobs.run_row_signal(
        spark, table_path(data_dir, "tick_bars"), scratch_path(spark, "signals")
    )


SIGNAL_BY_ROWS_SQL = f"SELECT seq, symbol, tick, ma_short, ma_long, buy FROM {sql.row_signals(sql.TICKS)}"


def signal_global_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row signal for the single-firm feed, treating it as one series across its symbol change."""
    return jobs.run_global_signal(
        spark, table_path(data_dir, "firm_ticks"), scratch_path(spark, "signals")
    )


SIGNAL_GLOBAL_ROWS_SQL = f"""
SELECT seq, tick, ma_short, ma_long, buy FROM {sql.row_signals(sql.FIRM_TICKS, "ORDER BY seq")}"""


def signal_by_rows_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol row signal from raw file lines, quarantining malformed lines."""
    return jobs.run_file_signal(
        spark, table_path(data_dir, "bar_lines"), scratch_path(spark, "run")
    )


SIGNAL_BY_ROWS_FROM_FILES_SQL = f"""
SELECT file_id, line_no, symbol, epoch_s, ma_short, ma_long, buy
FROM {sql.row_signals(sql.ACCEPTED_LINES, sql.PER_SYMBOL_BY_LINE)}"""


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the row signal for daily bars as a log: one line for the buy flag and one for the moving averages."""
    return jobs.run_signal_log(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "run")
    )


def signal_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a symbol's average close over 20 calendar days exceeds its 50-day average."""
    return jobs.run_calendar_signal(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "signals")
    )


SIGNAL_BY_CALENDAR_SQL = f"SELECT * FROM {sql.CALENDAR_SIGNALS}"


def signal_from_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar signal for the legacy archive, quarantining rows with unparseable dates."""
    return jobs.run_archive_signal(
        spark, table_path(data_dir, "dated_bars"), scratch_path(spark, "run")
    )


_ISO_DATED_BARS = """(
    SELECT symbol, close_price, CAST(epoch(day) AS BIGINT) AS epoch_s
    FROM (SELECT *, try_strptime(date_text, '%Y-%m-%d') AS day FROM dated_bars
          WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
    WHERE year(day) BETWEEN 1900 AND 2099 AND isfinite(close_price))"""
SIGNAL_FROM_TEXT_DATES_SQL = (
    f"SELECT * FROM {sql.calendar_signals(sql.assign_daily_windows(_ISO_DATED_BARS))}"
)


def signal_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal intervals for the single-firm feed, comparing the 20-tick and 50-tick average close."""
    return jobs.run_snapshot_signal(
        spark, table_path(data_dir, "firm_ticks"), scratch_path(spark, "signals")
    )


SIGNAL_BY_SNAPSHOT_SQL = f"""SELECT * EXCLUDE (symbol) FROM {sql.lifetime_signals(sql.FIRM_TICKS, key="0")}"""


def signal_by_day_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's lifetime signal as date ranges, excluding out-of-order daily bars."""
    return jobs.run_lifetime_signal(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "signals")
    )


_IN_ORDER_DAILY_BARS = f"(SELECT * FROM {sql.DAILY_BARS} QUALIFY epoch_s = max(epoch_s) OVER ({sql.PER_SYMBOL_BY_SEQ}))"
SIGNAL_BY_DAY_LIFETIMES_SQL = f"""
SELECT * REPLACE (DATE '1970-01-01' + CAST(valid_from AS INTEGER) AS valid_from,
                  DATE '1970-01-01' + CAST(valid_to AS INTEGER) AS valid_to)
FROM {sql.lifetime_signals(_IN_ORDER_DAILY_BARS, start="epoch_s // 86400")}"""


def split_adjusted_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily row signal on split- and dividend-adjusted closes to avoid false crossovers."""
    bars_path, actions_path = (
        table_path(data_dir, name) for name in ("unadjusted_bars", "corporate_actions")
    )
    return jobs.run_adjusted_signal(
        spark, bars_path, scratch_path(spark, "signals"), actions=actions_path
    )


_UNADJUSTED_BARS = f"(SELECT * FROM unadjusted_bars WHERE {sql.IS_VALID_EPOCH} AND isfinite(close_price))"
SPLIT_ADJUSTED_SIGNAL_SQL = f"""
WITH closes AS {sql.last_closes(_UNADJUSTED_BARS)},
notices AS (
    SELECT symbol, effective_date, split_ratio, dividend,
           arg_max(close_price, bar_date) FILTER (bar_date < effective_date) AS price
    FROM (FROM corporate_actions QUALIFY action_id = max(action_id) OVER (PARTITION BY symbol, effective_date))
    JOIN closes USING (symbol)
    GROUP BY ALL HAVING min(bar_date) < effective_date AND max(bar_date) >= effective_date),
factors AS (
    SELECT symbol, effective_date, (1 - IF(dividend > 0 AND dividend < price, dividend, 0) / price)
                                   / IF(isfinite(split_ratio) AND split_ratio > 0, split_ratio, 1) AS factor
    FROM notices),
adjusted AS (
    SELECT closes.symbol, bar_date, close_price, close_price * coalesce(product(factor), 1) AS adj_close
    FROM closes LEFT JOIN factors ON factors.symbol = closes.symbol AND effective_date > bar_date
    GROUP BY closes.symbol, bar_date, close_price)
SELECT * EXCLUDE (row_no) FROM {sql.with_row_signal("adjusted", sql.PER_SYMBOL_BY_DATE, "adj_close")}
WHERE row_no >= 50"""
