"""Data quality queries for the feeds: out-of-order rows, gaps, restatements and price outliers."""

from pyspark.sql import DataFrame, SparkSession

from meancross.analytics import estimates, quality
from meancross.analytics.outliers import clip_outliers
from meancross.operators import disorder
from meancross.operators.bars import tick_closes, usable_days
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.series import WHOLE_FEED
from meancross.sources.tables import read_table


def drop_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose tick is older than that of any previously received row, across all symbols."""
    bars = read_table(spark, data_dir, "tick_bars").select(
        "seq", "symbol", "tick", "close_price"
    )
    return disorder.drop_out_of_order(bars, WHOLE_FEED)


DROP_OUT_OF_ORDER_SQL = """
SELECT seq, symbol, tick, close_price FROM tick_bars QUALIFY tick = max(tick) OVER (ORDER BY seq)"""


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles of late-arriving bars, for choosing a stream's allowed lateness."""
    return estimates.lateness_quantiles(read_table(spark, data_dir, "tick_bars"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues per symbol in the raw tick feed, and flag whether it has enough valid bars for a signal."""
    return quality.feed_report(read_table(spark, data_dir, "tick_bars"))


FEED_QUALITY_REPORT_SQL = f"""
SELECT symbol, count(*) AS n_rows, count(*) FILTER (tick IS NULL) AS n_no_tick,
       count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price)) AS n_bad_close,
       count(*) FILTER (isfinite(high_price) AND isfinite(low_price) AND high_price < low_price) AS n_inverted,
       count(tick) - count(DISTINCT tick) AS n_repeats, count(*) FILTER (tick < newest) AS n_late,
       count(*) FILTER ({sql.IS_VALID_TICK}) >= 50 AS ready
FROM (SELECT *, max(tick) OVER ({sql.PER_SYMBOL_BY_SEQ}) AS newest FROM tick_bars) GROUP BY symbol"""


def disorder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals per symbol that would change if the feed were sorted by tick first."""
    return quality.order_sensitivity(
        tick_closes(read_table(spark, data_dir, "tick_bars"))
    )


DISORDER_IMPACT_SQL = f"""
SELECT a.symbol, count(*) FILTER (a.row_no <> t.row_no) AS n_moved,
       count(*) FILTER (a.row_no >= 50 AND t.row_no >= 50) AS n_compared,
       count(*) FILTER (a.buy <> t.buy) AS n_changed
FROM {sql.with_row_signal(sql.TICKS, sql.PER_SYMBOL_BY_SEQ)} a
JOIN {sql.with_row_signal(sql.TICKS, "PARTITION BY symbol ORDER BY tick, seq")} t USING (seq)
GROUP BY a.symbol HAVING count(*) >= 50"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than four days (a long weekend) in each symbol's daily bars, which leave windows sparse."""
    return quality.find_date_gaps(
        usable_days(read_table(spark, data_dir, "daily_bars"))
    )


FEED_GAPS_SQL = f"""
SELECT *, CAST(next_date - last_date AS INTEGER) AS gap_days FROM (
    SELECT symbol, lag(bar_date) OVER ({sql.PER_SYMBOL_BY_DATE}) AS last_date, bar_date AS next_date
    FROM (SELECT DISTINCT symbol, {sql.BAR_DATE} AS bar_date FROM {sql.DAILY_BARS}))
WHERE gap_days > 4"""


def signal_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published daily signals restated by each delivery, per symbol."""
    return quality.restatements(read_table(spark, data_dir, "daily_bars"))


_BARS_BY_VERSION = f"""(
    SELECT * FROM {sql.DAILY_BARS} JOIN (SELECT DISTINCT delivery AS version FROM daily_bars) ON delivery <= version)"""
_CLOSES_BY_VERSION = sql.last_closes(_BARS_BY_VERSION, "version, symbol")
SIGNAL_RESTATEMENT_SQL = f"""
WITH signals AS {sql.row_signals(_CLOSES_BY_VERSION, "PARTITION BY version, symbol ORDER BY bar_date")},
versions AS (
    SELECT delivery AS version, lag(delivery) OVER (ORDER BY delivery) AS previous FROM daily_bars GROUP BY delivery)
SELECT this.version AS delivery, this.symbol, count(*) AS n_signals,
       count(*) FILTER (earlier.buy IS NULL) AS n_new, count(*) FILTER (earlier.buy <> this.buy) AS n_flipped
FROM signals this JOIN versions USING (version)
LEFT JOIN signals earlier
  ON earlier.version = previous AND earlier.symbol = this.symbol AND earlier.bar_date = this.bar_date
GROUP BY ALL"""


def clip_bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine outlier closes per symbol and 50-day tumbling window, and return each window's mean without them."""
    clip_result = clip_outliers(usable_days(read_table(spark, data_dir, "daily_bars")))
    clip_result.removed.write.parquet(scratch_path(spark, "quarantine"))
    return clip_result.summary


CLIP_BAD_PRINTS_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT symbol, DATE '1970-01-01' + CAST(epoch_s // (50 * 86400) * 50 AS INTEGER) AS block_date,
           count(*) AS n_bars, 0 AS n_rounds, list(close_price) AS closes
    FROM {sql.DAILY_BARS} GROUP BY symbol, block_date
    UNION ALL
    SELECT symbol, block_date, n_bars, n_rounds + 1, kept
    FROM (SELECT *, [c FOR c IN closes IF abs(c - m) <= 3 * s + 1e-9 * abs(m)] AS kept
          FROM (SELECT *, list_avg(closes) AS m, list_stddev_pop(closes) AS s FROM passes))
    WHERE len(kept) < len(closes))
SELECT symbol, block_date, n_bars, n_bars - len(closes) AS n_removed, n_rounds, list_avg(closes) AS clean_mean
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY symbol, block_date)"""
