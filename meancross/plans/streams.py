"""Streaming and incremental jobs, backfilled from the tables in a data directory.

Each function replays a table through its job in several batches and returns the final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.functions import reducers
from meancross.functions.times import DAY_SECONDS
from meancross.jobs import stores
from meancross.operators.bars import select_epoch_closes, tick_closes, usable_days
from meancross.operators.lifetimes import with_lifetime
from meancross.operators.sweep import INTERVAL_COLUMNS
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.series import DEFAULT_LENGTHS, WHOLE_FEED
from meancross.sources.replay import replay_copies, replay_deliveries, replay_in_order
from meancross.sources.slices import slice_by_range
from meancross.sources.tables import read_table_stream, read_table, table_path
from meancross.streaming import (
    calendar_signals,
    cleaning,
    lifetime_signals,
    row_signals,
)
from meancross.streaming.job import create_append_job
from meancross.streaming.tally import SignalCounter


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return replay_in_order(df, scratch_path(df.sparkSession, "feed"))


def _stream_closes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _replay_as_stream(tick_closes(read_table(spark, data_dir, table)))


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    # Filter invalid bars from the stream rather than the table so that every delivery produces a micro-batch.
    bars = read_table(spark, data_dir, "daily_bars").select(
        "delivery", "symbol", "epoch_s", "close_price"
    )
    return usable_days(replay_deliveries(bars, scratch_path(spark, "feed")))


def table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw single-firm feed twice and return the rows received by the streaming job."""
    ticks = read_table(spark, data_dir, "firm_ticks").select(
        "seq", "tick", "close_price", "symbol"
    )
    stream = replay_copies(ticks, scratch_path(spark, "feed"), copies=2)
    return create_append_job(
        stream, scratch_path(spark, "job"), "received"
    ).run_to_end()


TABLE_REPLAY_SQL = """
SELECT row_number() OVER (ORDER BY copy_no, seq) AS replay_no, copy_no, seq, tick, close_price, symbol
FROM (SELECT *, unnest([1, 2]) AS copy_no FROM firm_ticks)"""


def stream_sliding_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol row signal on the tick stream."""
    job = row_signals.row_signal_job(
        _stream_closes(spark, data_dir, "tick_bars"), scratch_path(spark, "job")
    )
    return job.run_to_end().drop("close_price")


STREAM_SLIDING_STATE_SQL = f"SELECT seq, symbol, tick, ma_short, ma_long, buy FROM {sql.row_signals(sql.TICKS)}"


def stream_sliding_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom aggregates (median and maximum drawdown) over a sliding window of 20 streamed bars per symbol."""
    bars = _stream_closes(spark, data_dir, "tick_bars")
    job_dir = scratch_path(spark, "job")
    agg_funcs = {"median_close": reducers.median, "max_fall": reducers.deepest_fall}
    job = row_signals.sliding_reducer_job(
        bars, job_dir, DEFAULT_LENGTHS.short, agg_funcs
    )
    return job.run_to_end().drop("close_price")


STREAM_SLIDING_REDUCER_SQL = f"""
SELECT seq, symbol, tick, list_median(closes) AS median_close,
       list_max([list_max(closes[1:place]) - closes[place] FOR place IN range(1, 21)]) AS max_fall
FROM (SELECT *, list(close_price) OVER ({sql.PER_SYMBOL_BY_SEQ} ROWS 19 PRECEDING) AS closes FROM {sql.TICKS})
WHERE len(closes) = 20"""


def stream_global_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row signal on the single-firm stream as one unkeyed series."""
    bars = _replay_as_stream(
        tick_closes(read_table(spark, data_dir, "firm_ticks")).drop("symbol")
    )
    return (
        row_signals.row_signal_job(bars, scratch_path(spark, "job"), WHOLE_FEED)
        .run_to_end()
        .drop("close_price")
    )


STREAM_GLOBAL_SIGNAL_SQL = f"""
SELECT seq, tick, ma_short, ma_long, buy FROM {sql.row_signals(sql.FIRM_TICKS, "ORDER BY seq")}"""


def run_to_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row signal for daily bars as a scheduled job: each run processes new input, then stops."""
    bars = select_epoch_closes(read_table(spark, data_dir, "daily_bars"))
    input_dir = scratch_path(spark, "inbox")
    job_dir = scratch_path(spark, "job")
    for batch in slice_by_range(bars):
        batch.write.mode("append").parquet(input_dir)
        signals = row_signals.row_signal_job(
            read_table_stream(spark, input_dir), job_dir
        ).catch_up()
    return signals


RUN_TO_COMPLETION_SQL = f"""
SELECT seq, symbol, epoch_s, close_price, ma_short, ma_long, buy FROM {sql.row_signals(sql.DAILY_BARS)}"""


def callback_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the row signal for daily bars to a callback and return its counts when the stream ends."""
    bars = _replay_as_stream(
        select_epoch_closes(read_table(spark, data_dir, "daily_bars"))
    )
    counter = SignalCounter(spark, scratch_path(spark, "tally"))
    row_signals.callback_job(
        bars, scratch_path(spark, "job"), counter.receive, counter.end
    ).run_to_end()
    return counter.totals()


CALLBACK_SINK_SQL = f"""
SELECT symbol, count(*) AS n_signals, count(*) FILTER (buy) AS n_buy, min(seq) AS first_seq, max(seq) AS last_seq
FROM {sql.row_signals(sql.DAILY_BARS)} GROUP BY ALL"""


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's short and long moving averages cross in the tick stream."""
    bars = _stream_closes(spark, data_dir, "tick_bars")
    alerts = row_signals.crossover_alert_job(
        bars, scratch_path(spark, "job")
    ).run_to_end()
    return alerts.select(
        "seq", "symbol", "tick", "direction", "close_price", "ma_short", "ma_long"
    )


STREAM_CROSSOVER_ALERTS_SQL = f"""
SELECT seq, symbol, tick, CASE WHEN buy THEN 'up' ELSE 'down' END AS direction, close_price, ma_short, ma_long
FROM {sql.row_signals(sql.TICKS)} QUALIFY buy <> lag(buy) OVER ({sql.PER_SYMBOL_BY_SEQ})"""


def stream_latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, moving averages and signal as of the end of the stream."""
    bars = _stream_closes(spark, data_dir, "tick_bars")
    return row_signals.latest_signal_job(bars, scratch_path(spark, "job")).run_to_end()


STREAM_LATEST_SIGNAL_SQL = f"""
SELECT symbol, row_no AS n_bars, tick AS last_tick, close_price AS last_close, ma_short, ma_long, buy
FROM {sql.with_row_signal(sql.TICKS, "PARTITION BY symbol ORDER BY tick, seq")}
QUALIFY row_no = count(*) OVER (PARTITION BY symbol)"""


def stream_snapshot_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime signal on in-order bars from the single-firm stream, with one row per tick."""
    bars = _stream_closes(spark, data_dir, "firm_ticks")
    return lifetime_signals.snapshot_signal_job(
        bars, scratch_path(spark, "job")
    ).run_to_end()


_IN_ORDER_FIRM_TICKS = (
    f"(SELECT * FROM {sql.FIRM_TICKS} QUALIFY tick = max(tick) OVER (ORDER BY seq))"
)
STREAM_SNAPSHOT_SIGNAL_SQL = f"""
SELECT at_tick, ma_short, ma_long, buy FROM {sql.snapshots_per_tick(_IN_ORDER_FIRM_TICKS, key="0")}
WHERE ma_short IS NOT NULL"""


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams, matching each bar to the firm's bars at the same tick and the two preceding ticks."""
    bars = with_lifetime(_stream_closes(spark, data_dir, "tick_bars"))
    firm_bars = with_lifetime(
        _stream_closes(spark, data_dir, "firm_ticks").drop("symbol"), lifetime=3
    )
    firm_bars = firm_bars.toDF("firm_seq", "firm_tick", "firm_close", *INTERVAL_COLUMNS)
    joined = lifetime_signals.overlap_join_job(
        bars, firm_bars, scratch_path(spark, "job")
    ).run_to_end()
    return joined.select(
        "seq", "firm_seq", "symbol", "tick", "close_price", "firm_tick", "firm_close"
    )


STREAM_INTERVAL_JOIN_SQL = f"""
SELECT b.seq, f.seq AS firm_seq, b.symbol, b.tick, b.close_price, f.tick AS firm_tick, f.close_price AS firm_close
FROM {sql.TICKS} b JOIN (SELECT *, tick + unnest(range(3)) AS at_tick FROM {sql.FIRM_TICKS}) f ON b.tick = at_tick"""


def stream_drop_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each streamed row with a non-null tick, report its lateness within its symbol and whether it was kept."""
    bars = _replay_as_stream(read_table(spark, data_dir, "tick_bars"))
    annotated = cleaning.in_order_job(bars, scratch_path(spark, "job")).run_to_end()
    lateness = F.col("lateness")
    return annotated.select(
        "seq",
        "symbol",
        "tick",
        lateness.alias("behind_ticks"),
        (lateness == 0).alias("kept"),
    )


STREAM_DROP_OUT_OF_ORDER_SQL = f"""
SELECT *, behind_ticks = 0 AS kept FROM (
    SELECT seq, symbol, tick, max(tick) OVER ({sql.PER_SYMBOL_BY_SEQ}) - tick AS behind_ticks
    FROM tick_bars WHERE tick IS NOT NULL)"""


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily bar stream, keeping restatements."""
    bars = _replay_as_stream(read_table(spark, data_dir, "daily_bars").drop("delivery"))
    return cleaning.first_seen_job(bars, scratch_path(spark, "job")).run_to_end()


STREAM_DEDUP_BARS_SQL = f"""
SELECT min(seq) AS seq, {sql.BAR_FIELDS} FROM daily_bars WHERE epoch_s IS NOT NULL GROUP BY ALL"""


def complete_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar signal on the daily bar stream, rewriting the full result after each micro-batch."""
    bars = _replay_as_stream(
        select_epoch_closes(read_table(spark, data_dir, "daily_bars"))
    )
    return calendar_signals.complete_calendar_job(
        bars, scratch_path(spark, "job")
    ).run_to_end()


COMPLETE_SINK_SQL = f"SELECT * FROM {sql.CALENDAR_SIGNALS}"


def stream_calendar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the calendar signal for each delivery, including all late bars, and return the final table."""
    job = calendar_signals.upserting_calendar_job(
        _stream_deliveries(spark, data_dir), scratch_path(spark, "job")
    )
    return job.run_to_end()


STREAM_CALENDAR_UPSERT_SQL = f"""
SELECT symbol, result_date, ma_short, ma_long, buy, n_bars, last_delivery
FROM {sql.calendar_signals(sql.assign_daily_windows(sql.DAILY_BARS), ", count(*) AS n_bars, max(delivery) AS last_delivery")}"""


def stream_window_list_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom aggregates (short- and long-window medians) to each 50-day window of the daily bar stream."""
    bars = _replay_as_stream(
        select_epoch_closes(read_table(spark, data_dir, "daily_bars"))
    )
    job_dir = scratch_path(spark, "job")
    short_median = partial(
        reducers.median_close, within_s=(DEFAULT_LENGTHS.short + 1) * DAY_SECONDS
    )
    agg_funcs = {"median_short": short_median, "median_long": reducers.median_close}
    return calendar_signals.calendar_apply_job(
        bars, job_dir, DEFAULT_LENGTHS.long, agg_funcs
    ).run_to_end()


STREAM_WINDOW_LIST_UDF_SQL = f"""
SELECT symbol, result_date, count(*) AS n_bars, median(close_price) FILTER (in_short) AS median_short,
       median(close_price) AS median_long
FROM {sql.assign_daily_windows(sql.DAILY_BARS)} GROUP BY ALL"""


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar windows finalized with a one-second watermark delay, as first emitted."""
    job = calendar_signals.watermarked_calendar_job(
        _stream_deliveries(spark, data_dir), scratch_path(spark, "job")
    )
    return job.run_to_end()


WATERMARK_LATE_DATA_SQL = f"""
WITH marks AS (
    SELECT delivery, max(mark) OVER () AS last_mark,
           max(mark) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS closed_up_to
    FROM (SELECT delivery, max(epoch_s) FILTER ({sql.IS_VALID_EPOCH} AND isfinite(close_price)) - 1 AS mark
          FROM daily_bars GROUP BY delivery)),
counted AS (
    SELECT * FROM {sql.assign_daily_windows(sql.DAILY_BARS)} JOIN marks USING (delivery)
    WHERE end_s <= last_mark AND (closed_up_to IS NULL OR end_s > closed_up_to))
SELECT * FROM {sql.calendar_signals("counted")}"""


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the bar store and return the latest bar per symbol and timestamp."""
    return stores.merge_bars(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "store")
    )


BAR_STORE_UPSERT_SQL = """
SELECT symbol, epoch_s, seq, delivery, open_price, high_price, low_price, close_price, volume FROM daily_bars
WHERE symbol IS NOT NULL AND epoch_s IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY symbol, epoch_s)"""


def bar_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries, compact the bar store to its latest three versions and return the retained rows."""
    store = stores.BarStore(spark, scratch_path(spark, "store"))
    stores.apply_deliveries(store, read_table(spark, data_dir, "daily_bars"))
    store.compact()
    retained = store.held()
    return retained.select("seq", *retained.drop("seq").columns)


BAR_STORE_COMPACTION_SQL = """
WITH retained AS (SELECT DISTINCT delivery AS version FROM daily_bars ORDER BY version DESC LIMIT 3),
members AS (
    SELECT version, max(seq) AS seq FROM daily_bars JOIN retained ON delivery <= version
    WHERE symbol IS NOT NULL AND epoch_s IS NOT NULL GROUP BY version, symbol, epoch_s)
SELECT seq, symbol, epoch_s, delivery, open_price, high_price, low_price, close_price, volume,
       first_version, last_version
FROM (SELECT seq, min(version) AS first_version, max(version) AS last_version FROM members GROUP BY seq)
JOIN daily_bars USING (seq)"""


def incremental_signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored daily row signal with each delivery's new and corrected bars."""
    return stores.refresh_signals(
        spark, table_path(data_dir, "daily_bars"), scratch_path(spark, "store")
    )


INCREMENTAL_SIGNAL_REFRESH_SQL = f"""
SELECT symbol, bar_date, close_price, ma_short, ma_long, buy FROM {sql.DAILY_SIGNALS}"""
