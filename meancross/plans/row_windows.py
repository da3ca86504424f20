"""Queries over row-based windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.analytics.seasons import year_on_year
from meancross.functions import reducers
from meancross.operators import moving, positions
from meancross.operators.bars import (
    select_epoch_closes,
    tick_closes,
    filter_valid_ticks,
)
from meancross.operators.moving import SIGNAL_COLUMNS
from meancross.operators.segments import ROW_NO
from meancross.operators.user_functions import sliding_reduce, strided_apply
from meancross.plans import sql_parts as sql
from meancross.series import BY_ARRIVAL, BY_EPOCH, BY_TICK, DEFAULT_LENGTHS, WHOLE_FEED
from meancross.sources.tables import read_table

BAR_ID_COLUMNS = ("seq", "symbol", "tick")
SHORT = DEFAULT_LENGTHS.short
LONG = DEFAULT_LENGTHS.long


def project_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sequence number, symbol, tick and close of each valid bar in the tick feed."""
    return tick_closes(read_table(spark, data_dir, "tick_bars"))


PROJECT_CLOSE_SQL = f"SELECT seq, symbol, tick, close_price FROM {sql.TICKS}"


def buy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid bar's moving averages and buy flag, which are null during the symbol's warm-up period."""
    signals = moving.row_signal(
        project_close(spark, data_dir), BY_ARRIVAL, keep_warm_up=True
    )
    return signals.select(*BAR_ID_COLUMNS, *SIGNAL_COLUMNS)


BUY_FLAG_SQL = f"""
SELECT seq, symbol, tick, ma_short, ma_long, buy FROM {sql.with_row_signal(sql.TICKS, sql.PER_SYMBOL_BY_SEQ)}"""


def sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20-bar moving average in tick order, so late bars are ordered by event time."""
    return moving.sliding_mean(project_close(spark, data_dir), BY_TICK, SHORT).select(
        *BAR_ID_COLUMNS, "mean_close"
    )


SLIDING_MEAN_SQL = f"""
SELECT seq, symbol, tick, {sql.rolling_mean(20)} AS mean_close FROM {sql.TICKS}
WINDOW w AS (PARTITION BY symbol ORDER BY tick, seq) QUALIFY mean_close IS NOT NULL"""


def global_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar moving average over the whole feed, without partitioning by symbol."""
    means = moving.sliding_mean(project_close(spark, data_dir), WHOLE_FEED, LONG)
    return means.select("seq", "tick", "mean_close")


GLOBAL_SLIDING_MEAN_SQL = f"""
SELECT seq, tick, {sql.rolling_mean(50)} AS mean_close FROM {sql.TICKS}
WINDOW w AS (ORDER BY seq) QUALIFY mean_close IS NOT NULL"""


def aligned_short_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm's 20-bar moving average from its 50th bar onward, to align with the 50-bar average."""
    means = moving.moving_means(
        tick_closes(read_table(spark, data_dir, "firm_ticks")),
        WHOLE_FEED,
        {"ma_short": SHORT},
    )
    return means.filter(F.col(ROW_NO) >= LONG).select("seq", "tick", "ma_short")


ALIGNED_SHORT_MEAN_SQL = f"""SELECT seq, tick, ma_short FROM {sql.row_signals(sql.FIRM_TICKS, "ORDER BY seq")}"""


def multi_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol moving averages over 20, 50, 200 and 2,000 bars, each null until its window is full."""
    lengths = {f"ma_{length}": length for length in (20, 50, 200, 2000)}
    return moving.moving_means(
        project_close(spark, data_dir), BY_ARRIVAL, lengths
    ).select(*BAR_ID_COLUMNS, *lengths)


MULTI_WINDOW_MEANS_SQL = f"""
SELECT seq, symbol, tick, {sql.rolling_mean(20)} AS ma_20, {sql.rolling_mean(50)} AS ma_50,
       {sql.rolling_mean(200)} AS ma_200, {sql.rolling_mean(2000)} AS ma_2000
FROM {sql.TICKS} WINDOW w AS ({sql.PER_SYMBOL_BY_SEQ})"""


def volume_weighted_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's row-based signal using volume-weighted moving averages."""
    bars = filter_valid_ticks(read_table(spark, data_dir, "tick_bars"))
    return moving.volume_weighted_signal(bars, BY_ARRIVAL).select(
        *BAR_ID_COLUMNS, *SIGNAL_COLUMNS
    )


VOLUME_WEIGHTED_SIGNAL_SQL = f"""
SELECT *, {sql.BUY} AS buy FROM (
    SELECT seq, symbol, tick,
           sum(close_price * weight) OVER (w ROWS 19 PRECEDING)
               / nullif(sum(weight) OVER (w ROWS 19 PRECEDING), 0) AS ma_short,
           sum(close_price * weight) OVER (w ROWS 49 PRECEDING)
               / nullif(sum(weight) OVER (w ROWS 49 PRECEDING), 0) AS ma_long
    FROM (SELECT *, CASE WHEN volume > 0 THEN volume ELSE 0 END AS weight FROM {sql.TICKS})
    WINDOW w AS ({sql.PER_SYMBOL_BY_SEQ}) QUALIFY row_number() OVER w >= 50)"""


def exponential_mean_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's row-based signal using exponential moving averages with spans of 20 and 50."""
    signals = moving.exponential_signal(project_close(spark, data_dir), BY_ARRIVAL)
    return signals.select(*BAR_ID_COLUMNS, *SIGNAL_COLUMNS)


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20-bar Bollinger Bands (mean +/- 2 standard deviations) and min and max close."""
    bands = moving.rolling_bands(project_close(spark, data_dir), BY_ARRIVAL)
    return bands.select(
        *BAR_ID_COLUMNS,
        "mean_close",
        "lower_band",
        "upper_band",
        "min_close",
        "max_close",
    )


ROLLING_BANDS_SQL = f"""
SELECT seq, symbol, tick, avg(close_price) OVER w AS mean_close,
       avg(close_price) OVER w - 2 * stddev_pop(close_price) OVER w AS lower_band,
       avg(close_price) OVER w + 2 * stddev_pop(close_price) OVER w AS upper_band,
       min(close_price) OVER w AS min_close, max(close_price) OVER w AS max_close
FROM {sql.TICKS} WINDOW w AS ({sql.PER_SYMBOL_BY_SEQ} ROWS 19 PRECEDING) QUALIFY count(*) OVER w = 20"""


def merge_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the short and long moving averages into one numbered sequence per symbol, short first."""
    merged = moving.interleaved_means(
        project_close(spark, data_dir), BY_ARRIVAL, {"short": SHORT, "long": LONG}
    )
    return merged.select("seq", "branch", "symbol", "item_no", "tick", "mean_close")


MERGE_BRANCHES_SQL = f"""
WITH means AS {sql.with_row_signal(sql.TICKS, sql.PER_SYMBOL_BY_SEQ)}
SELECT seq, branch, symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq, branch DESC) AS item_no,
       tick, mean_close
FROM (SELECT *, 'short' AS branch, ma_short AS mean_close FROM means WHERE row_no >= 20
      UNION ALL SELECT *, 'long', ma_long FROM means WHERE row_no >= 50)"""


def skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip each symbol's first 30 raw tick rows, the difference between the long and short window lengths."""
    bars = read_table(spark, data_dir, "tick_bars").select(
        *BAR_ID_COLUMNS, "close_price"
    )
    return positions.skip_rows(bars, BY_ARRIVAL, LONG - SHORT)


SKIP_ROWS_SQL = f"""
SELECT seq, symbol, tick, close_price FROM tick_bars QUALIFY row_number() OVER ({sql.PER_SYMBOL_BY_SEQ}) > 30"""


def tumbling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's bars into non-overlapping pairs and flag whether the first closed above the second."""
    return positions.tumbling_pairs(project_close(spark, data_dir), BY_ARRIVAL).select(
        "symbol",
        "pair_no",
        F.col("first.seq").alias("first_seq"),
        F.col("second.seq").alias("second_seq"),
        "first.tick",
        F.col("first.close_price").alias("first_close"),
        F.col("second.close_price").alias("second_close"),
        (F.col("first.close_price") > F.col("second.close_price")).alias("first_above"),
    )


TUMBLING_PAIRS_SQL = f"""
SELECT symbol, pair_no, min(seq) AS first_seq, max(seq) AS second_seq, arg_min(tick, seq) AS tick,
       arg_min(close_price, seq) AS first_close, arg_max(close_price, seq) AS second_close,
       first_close > second_close AS first_above
FROM (SELECT *, (row_number() OVER ({sql.PER_SYMBOL_BY_SEQ}) + 1) // 2 AS pair_no FROM {sql.TICKS})
GROUP BY symbol, pair_no HAVING count(*) = 2"""


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's k-th daily bar of a year to its k-th bar of the previous year."""
    return year_on_year(select_epoch_closes(read_table(spark, data_dir, "daily_bars")))


POSITIONAL_ZIP_SQL = f"""
WITH items AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_year ORDER BY epoch_s, seq) AS item_no
    FROM (SELECT *, CAST(year({sql.BAR_DATE}) AS INTEGER) AS bar_year FROM {sql.DAILY_BARS}))
SELECT a.seq, a.symbol, a.bar_year, a.item_no, a.epoch_s, a.close_price,
       b.seq AS prior_seq, b.epoch_s AS prior_epoch_s, b.close_price AS prior_close
FROM items a JOIN items b
  ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.bar_year = b.bar_year + 1 AND a.item_no = b.item_no"""


def sliding_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two user-defined aggregates, recency-weighted mean and median, to sliding windows of 20 daily bars."""
    agg_funcs = {
        "weighted_mean": reducers.recency_weighted_mean,
        "median_close": reducers.median,
    }
    reduced = sliding_reduce(
        select_epoch_closes(read_table(spark, data_dir, "daily_bars")),
        BY_EPOCH,
        SHORT,
        agg_funcs,
    )
    return reduced.select("seq", "symbol", "epoch_s", *agg_funcs)


SLIDING_REDUCER_SQL = f"""
SELECT seq, symbol, epoch_s, list_sum([closes[i] * i FOR i IN range(1, 21)]) / 210 AS weighted_mean,
       (list_sort(closes)[10] + list_sort(closes)[11]) / 2 AS median_close
FROM (SELECT *, list(close_price) OVER (PARTITION BY symbol ORDER BY epoch_s, seq ROWS 19 PRECEDING) AS closes
      FROM {sql.DAILY_BARS})
WHERE len(closes) = 20"""


def strided_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the firm's lowest and highest bar in every tenth 50-bar window with a user-defined table function."""
    bars = tick_closes(read_table(spark, data_dir, "firm_ticks")).drop("symbol")
    return strided_apply(
        bars, WHOLE_FEED, LONG, 10, reducers.extreme_bars, reducers.EXTREME_BARS_SCHEMA
    )


STRIDED_WINDOW_APPLY_SQL = f"""
WITH bars AS (SELECT *, row_number() OVER (ORDER BY seq) AS row_no FROM {sql.FIRM_TICKS}),
members AS (
    SELECT (row_no - 40) // 10 AS window_no, seq AS end_seq, row_no - unnest(range(50)) AS member_no
    FROM bars WHERE row_no >= 50 AND row_no % 10 = 0)
SELECT window_no, kind, end_seq, seq, tick, close_price
FROM (SELECT *, unnest(['low', 'high']) AS kind FROM members JOIN bars ON row_no = member_no)
QUALIFY row_number() OVER (
    PARTITION BY window_no, kind ORDER BY CASE kind WHEN 'low' THEN close_price ELSE -close_price END, seq) = 1"""
