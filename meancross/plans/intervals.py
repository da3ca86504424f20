"""Queries over validity intervals (event lifetimes) and temporal joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.analytics.market import with_firm_signal
from meancross.analytics.trades import buy_periods
from meancross.functions.prices import finite_or_null
from meancross.operators import lifetimes
from meancross.operators.bars import resample, tick_closes, filter_valid_ticks
from meancross.operators.joins import overlap_join
from meancross.operators.sweep import INTERVAL_COLUMNS
from meancross.plans import sql_parts as sql
from meancross.series import DEFAULT_LENGTHS, PER_SYMBOL
from meancross.sources.tables import read_table

HOP_TICKS = 10
QUOTE_LIFETIME = 50


def _closes(spark: SparkSession, data_dir: str, table: str = "tick_bars") -> DataFrame:
    return tick_closes(read_table(spark, data_dir, table))


def to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of the firm's bars the validity interval [tick, tick + 1)."""
    return lifetimes.with_lifetime(_closes(spark, data_dir, "firm_ticks"))


TO_INTERVALS_SQL = f"""
SELECT seq, symbol, tick, close_price, tick AS valid_from, tick + 1 AS valid_to FROM {sql.FIRM_TICKS}"""


def hopping_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar a 50-tick validity interval starting at its tick rounded up to a multiple of ten."""
    return lifetimes.with_lifetime(
        _closes(spark, data_dir), DEFAULT_LENGTHS.long, HOP_TICKS
    )


_HOP_START = sql.floor_to("tick + 9", 10)
HOPPING_LIFETIME_SQL = f"""
SELECT seq, symbol, tick, close_price, {_HOP_START} AS valid_from, valid_from + 50 AS valid_to FROM {sql.TICKS}"""


def snapshot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close over the last 50 ticks, as intervals over which it is constant."""
    return lifetimes.snapshot_mean(
        _closes(spark, data_dir), PER_SYMBOL, DEFAULT_LENGTHS.long
    )


SNAPSHOT_MEAN_SQL = f"""
SELECT symbol, at_tick AS valid_from, lead(at_tick) OVER (PARTITION BY symbol ORDER BY at_tick) AS valid_to,
       n_alive, ma_long AS mean_close
FROM {sql.snapshots_per_tick(sql.TICKS)} WHERE is_long_cut QUALIFY n_alive > 0"""


def per_symbol_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime signal independently for each symbol."""
    return lifetimes.lifetime_signal(_closes(spark, data_dir), PER_SYMBOL)


PER_SYMBOL_APPLY_SQL = f"SELECT * FROM {sql.lifetime_signals(sql.TICKS)}"


def hopping_lifetime_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's lifetime signal with a 10-tick hop, so it changes at most once per hop."""
    return lifetimes.lifetime_signal(
        _closes(spark, data_dir), PER_SYMBOL, hop=HOP_TICKS
    )


HOPPING_LIFETIME_SIGNAL_SQL = (
    f"SELECT * FROM {sql.lifetime_signals(sql.TICKS, _HOP_START)}"
)


def buy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous tick intervals during which each symbol's lifetime signal is buy."""
    return buy_periods(_closes(spark, data_dir))


BUY_INTERVALS_SQL = f"""
SELECT symbol, min(at_tick) AS valid_from, max(at_tick) + 1 AS valid_to, max(ma_short) AS peak_ma_short
FROM (SELECT *, at_tick - row_number() OVER (PARTITION BY symbol ORDER BY at_tick) AS run
      FROM {sql.snapshots_per_tick(sql.TICKS)} WHERE buy)
GROUP BY symbol, run"""


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's quotes to the firm's quotes on overlapping validity intervals."""
    quotes = lifetimes.standing_quotes(
        _closes(spark, data_dir), PER_SYMBOL, QUOTE_LIFETIME
    )
    firm_quotes = lifetimes.standing_quotes(
        _closes(spark, data_dir, "firm_ticks"), (), QUOTE_LIFETIME
    )
    firm_quotes = firm_quotes.withColumnsRenamed(
        {"seq": "firm_seq", "close_price": "firm_close"}
    )
    joined = overlap_join(quotes, firm_quotes, split_crowded=False)
    return joined.select(
        "seq", "firm_seq", "symbol", *INTERVAL_COLUMNS, "close_price", "firm_close"
    )


def _quotes_per_tick_sql(source: str, partition_key: str) -> str:
    return f"""(
    SELECT *, unnest(range(tick, least(next_tick, tick + 50))) AS at_tick
    FROM (SELECT *, lead(tick) OVER (PARTITION BY {partition_key} ORDER BY tick) AS next_tick
          FROM (SELECT * FROM {source} QUALIFY seq = max(seq) OVER (PARTITION BY {partition_key}, tick))))"""


INTERVAL_JOIN_SQL = f"""
SELECT q.seq, f.seq AS firm_seq, q.symbol, min(at_tick) AS valid_from, max(at_tick) + 1 AS valid_to,
       q.close_price, f.close_price AS firm_close
FROM {_quotes_per_tick_sql(sql.TICKS, "symbol")} q JOIN {_quotes_per_tick_sql(sql.FIRM_TICKS, "true")} f USING (at_tick)
GROUP BY ALL"""


def interval_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the active quotes across symbols per interval; each quote is valid until its symbol's next quote."""
    bars = tick_closes(read_table(spark, data_dir, "tick_bars"))
    return lifetimes.interval_mean(lifetimes.standing_quotes(bars, PER_SYMBOL))


INTERVAL_MEAN_SQL = f"""
WITH quotes AS (
    SELECT close_price, tick AS since, lead(tick, 1, tick + 1) OVER (PARTITION BY symbol ORDER BY tick) AS until
    FROM (FROM {sql.TICKS} QUALIFY seq = max(seq) OVER (PARTITION BY symbol, tick))),
pieces AS (
    SELECT valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT unnest([since, until]) AS valid_from FROM quotes))
SELECT valid_from, valid_to, count(*) AS n_alive, avg(close_price) AS mean_close
FROM pieces JOIN quotes ON since <= valid_from AND valid_from < until GROUP BY ALL"""


def interval_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the firm's bars, each valid for three ticks, to attach the rising flag of every overlapping bar."""
    bars = lifetimes.with_lifetime(
        filter_valid_ticks(read_table(spark, data_dir, "firm_ticks")), lifetime=3
    )
    is_rising = F.col("close_price") > finite_or_null("open_price")
    flags = bars.select(
        F.col("seq").alias("flag_seq"), is_rising.alias("rising"), *INTERVAL_COLUMNS
    )
    joined = overlap_join(bars.select("seq", "close_price", *INTERVAL_COLUMNS), flags)
    return joined.select("seq", "flag_seq", *INTERVAL_COLUMNS, "close_price", "rising")


INTERVAL_ANNOTATE_SQL = f"""
SELECT a.seq, b.seq AS flag_seq, greatest(a.tick, b.tick) AS valid_from, least(a.tick, b.tick) + 3 AS valid_to,
       a.close_price, CASE WHEN isfinite(b.open_price) THEN b.close_price > b.open_price END AS rising
FROM (SELECT *, tick + unnest(range(-2, 3)) AS near FROM {sql.FIRM_TICKS}) a JOIN {sql.FIRM_TICKS} b ON b.tick = near"""


def bars_with_firm_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every feed row to the firm's latest signal at or before its tick, avoiding look-ahead."""
    bars = read_table(spark, data_dir, "tick_bars").select("seq", "symbol", "tick")
    return with_firm_signal(bars, _closes(spark, data_dir, "firm_ticks"))


BARS_WITH_FIRM_SIGNAL_SQL = f"""
WITH firm AS (
    SELECT * FROM {sql.row_signals(sql.FIRM_TICKS, "ORDER BY tick, seq")}
    QUALIFY seq = max(seq) OVER (PARTITION BY tick))
SELECT b.seq, b.symbol, b.tick, f.seq AS firm_seq, f.tick AS firm_tick, f.buy AS firm_buy
FROM (SELECT * FROM tick_bars WHERE tick IS NOT NULL) b ASOF LEFT JOIN firm f ON b.tick >= f.tick
UNION ALL SELECT seq, symbol, tick, NULL, NULL, NULL FROM tick_bars WHERE tick IS NULL"""


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the feed into 60-tick OHLCV bars for computing signals on a longer timeframe."""
    return resample(filter_valid_ticks(read_table(spark, data_dir, "tick_bars")), 60)


RESAMPLE_BARS_SQL = f"""
SELECT symbol, {sql.floor_to("tick", 60)} AS bucket_tick, count(*) AS n_bars,
       first(open_price ORDER BY tick, seq) FILTER (isfinite(open_price)) AS open_price,
       max(high_price) FILTER (isfinite(high_price)) AS high_price,
       min(low_price) FILTER (isfinite(low_price)) AS low_price,
       last(close_price ORDER BY tick, seq) AS close_price, TRY_CAST(sum(volume) AS BIGINT) AS volume
FROM {sql.TICKS} GROUP BY ALL"""
