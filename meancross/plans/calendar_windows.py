"""Queries over event time and calendar-day windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.functions.reducers import trimmed_mean
from meancross.functions.times import (
    DAY_SECONDS,
    event_time,
    is_epoch_seconds,
    midnight_epoch,
    parse_iso_date,
)
from meancross.jobs.files import export_windows
from meancross.operators import calendar
from meancross.operators.bars import drop_null_signals, select_epoch_closes
from meancross.operators.calendar import RESULT_ORDER
from meancross.operators.moving import SIGNAL_COLUMNS
from meancross.operators.positions import RANK
from meancross.operators.user_functions import calendar_apply
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.series import DEFAULT_LENGTHS
from meancross.sources.tables import read_table, table_path

FIRST_RESULTS_LIMIT = 600
WINDOW_DAYS = DEFAULT_LENGTHS.long


def _read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_epoch_closes(read_table(spark, data_dir, "daily_bars"))


def _read_timestamped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars").filter(is_epoch_seconds("epoch_s"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each daily bar's epoch seconds to a timestamp, or null if missing or out of range."""
    bars = read_table(spark, data_dir, "daily_bars")
    return bars.select(
        "seq", "symbol", "epoch_s", event_time("epoch_s").alias("bar_time")
    )


EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT seq, symbol, epoch_s, CASE WHEN {sql.IS_VALID_EPOCH} THEN make_timestamp(epoch_s * 1000000) END AS bar_time
FROM daily_bars"""


def date_text_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived bar's `yyyy-MM-dd` date as a timestamp at midnight UTC, or null if invalid."""
    bar_time = F.timestamp_seconds(midnight_epoch(parse_iso_date("date_text"))).alias(
        "bar_time"
    )
    return read_table(spark, data_dir, "dated_bars").select(
        "symbol", "date_text", bar_time, "close_price"
    )


DATE_TEXT_TO_TIMESTAMP_SQL = """
SELECT symbol, date_text,
       CASE WHEN regexp_full_match(date_text, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_text, '%Y-%m-%d') END AS bar_time,
       close_price
FROM dated_bars"""


def hopping_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily bar to every 50-day window containing it, flagging whether it is in the short window."""
    windows = calendar.assign_daily_windows(_read_timestamped_bars(spark, data_dir))
    bar_time = F.timestamp_seconds("epoch_s").alias("bar_time")
    return windows.select(
        "seq",
        "result_date",
        "symbol",
        bar_time,
        "window_start",
        "window_end",
        "in_short",
    )


_TIMESTAMPED_BARS = f"(SELECT * FROM daily_bars WHERE {sql.IS_VALID_EPOCH})"
HOPPING_ASSIGN_SQL = f"""
SELECT seq, result_date, symbol, make_timestamp(epoch_s * 1000000) AS bar_time,
       CAST(result_date - 50 AS TIMESTAMP) AS window_start, CAST(result_date AS TIMESTAMP) AS window_end, in_short
FROM {sql.assign_daily_windows(_TIMESTAMPED_BARS)}"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result date, start, short-window cutoff and end of each non-empty daily window."""
    return calendar.daily_window_bounds(_read_valid_bars(spark, data_dir))


WINDOW_BOUNDS_SQL = f"""
SELECT DISTINCT result_date, CAST(result_date - 50 AS TIMESTAMP) AS window_start,
       CAST(result_date - 21 AS TIMESTAMP) AS short_cutoff, CAST(result_date AS TIMESTAMP) AS window_end
FROM {sql.assign_daily_windows(sql.DAILY_BARS)}"""


def hopping_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close over 50-day hopping windows with a 7-day hop."""
    return calendar.hopping_mean(
        _read_valid_bars(spark, data_dir), WINDOW_DAYS * DAY_SECONDS, 7 * DAY_SECONDS
    )


HOPPING_MEAN_SQL = f"""
SELECT symbol, make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 50 * 86400) * 1000000) AS window_end,
       count(*) AS n_bars, avg(close_price) AS mean_close
FROM (SELECT *, (epoch_s // 604800 - unnest(range(8))) * 604800 AS start_s FROM {sql.DAILY_BARS})
WHERE epoch_s < start_s + 50 * 86400 GROUP BY ALL"""


def hopping_tail_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bar count and mean close of each daily short window; the mean is null for an empty window."""
    sums = calendar.bar_window_sums(_read_valid_bars(spark, data_dir), DEFAULT_LENGTHS)
    short_mean = F.try_divide("short_total", "short_n").alias("ma_short")
    return sums.select(
        "symbol", "result_date", F.col("short_n").alias("n_bars"), short_mean
    )


HOPPING_TAIL_MEAN_SQL = f"""
SELECT symbol, result_date, count(*) FILTER (in_short) AS n_bars, avg(close_price) FILTER (in_short) AS ma_short
FROM {sql.assign_daily_windows(sql.DAILY_BARS)} GROUP BY ALL"""


def project_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two calendar moving averages, named by window length for downstream consumers."""
    return calendar.label_means_by_length(
        calendar.calendar_signal(_read_valid_bars(spark, data_dir))
    )


PROJECT_RESULT_SQL = f"""
SELECT symbol, result_date, ma_short AS ma_20_days, ma_long AS ma_50_days FROM {sql.CALENDAR_SIGNALS}"""


def filter_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop days whose calendar signal is null because the short window is empty."""
    return drop_null_signals(
        calendar.calendar_signal(_read_valid_bars(spark, data_dir))
    )


FILTER_DEFINED_SQL = f"SELECT * FROM {sql.CALENDAR_SIGNALS} WHERE buy IS NOT NULL"


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all calendar signals sorted by date, then symbol."""
    return calendar.calendar_signal(_read_valid_bars(spark, data_dir)).orderBy(
        *RESULT_ORDER
    )


ORDER_RESULTS_SQL = (
    f"SELECT * FROM {sql.CALENDAR_SIGNALS} ORDER BY result_date, symbol NULLS FIRST"
)


def first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 600 calendar signals by date and symbol, in order and with row numbers."""
    page = calendar.first_signals(
        _read_valid_bars(spark, data_dir), FIRST_RESULTS_LIMIT
    )
    return page.select(
        F.col(RANK).alias("row_no"), "symbol", "result_date", *SIGNAL_COLUMNS
    ).orderBy("row_no")


FIRST_RESULTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY result_date, symbol NULLS FIRST) AS INTEGER) AS row_no, *
FROM {sql.CALENDAR_SIGNALS} ORDER BY row_no LIMIT 600"""


def hopping_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's 50-day windows as arrays of time and close, and return a summary per window."""
    return export_windows(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "windows")
    )


HOPPING_COLLECT_SQL = f"""
SELECT symbol, result_date, count(*) AS n_bars, string_agg(seq, ',' ORDER BY epoch_s, seq) AS seq_list,
       first(close_price ORDER BY epoch_s, seq) AS first_close, last(close_price ORDER BY epoch_s, seq) AS last_close
FROM {sql.assign_daily_windows(sql.DAILY_BARS)} GROUP BY ALL"""


def array_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, latest time and both means from arrays of bars, per symbol and 50-day tumbling window."""
    return calendar.aggregate_window_lists(
        calendar.collect_block_lists(
            _read_timestamped_bars(spark, data_dir), WINDOW_DAYS
        )
    )


ARRAY_WINDOW_MEAN_SQL = f"""
SELECT symbol, DATE '1970-01-01' + CAST(end_day AS INTEGER) AS result_date, count(*) AS n_items,
       count(*) FILTER (isfinite(close_price)) AS n_finite, max(epoch_s) AS last_epoch_s,
       avg(close_price) FILTER (isfinite(close_price) AND epoch_s > (end_day - 21) * 86400) AS ma_short,
       avg(close_price) FILTER (isfinite(close_price)) AS ma_long
FROM (SELECT *, (epoch_s // (50 * 86400) + 1) * 50 AS end_day FROM {_TIMESTAMPED_BARS}) GROUP BY symbol, end_day"""


def window_list_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a trimmed mean UDF to each symbol's 50-day windows."""
    return calendar_apply(
        _read_valid_bars(spark, data_dir), WINDOW_DAYS, trimmed_mean, "trimmed_mean"
    )


WINDOW_LIST_UDF_SQL = f"""
SELECT symbol, result_date, n_bars, list_avg(closes[n_bars // 10 + 1 : n_bars - n_bars // 10]) AS trimmed_mean
FROM (SELECT symbol, result_date, count(*) AS n_bars, list_sort(list(close_price)) AS closes
      FROM {sql.assign_daily_windows(sql.DAILY_BARS)} GROUP BY ALL)"""
