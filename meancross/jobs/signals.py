"""Batch jobs that compute signals from stored bars.

Each job returns the table it wrote. It fails if the input is missing, the output already exists, or the
window lengths do not satisfy 0 < short < long.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.analytics.adjustments import adjusted_closes
from meancross.analytics.backtests import portfolio
from meancross.analytics.daily import (
    get_daily_closes,
    get_daily_close_candidates,
    get_latest_daily_records,
    with_daily_signal,
)
from meancross.functions.prices import is_finite
from meancross.functions.text import means_line, signal_line
from meancross.functions.times import DAY_SECONDS, floor_div, parse_iso_date, utc_date
from meancross.jobs.files import sort_out_lines, quarantine_invalid_dates
from meancross.operators.bars import drop_null_signals, usable_days, filter_valid_ticks
from meancross.operators.calendar import calendar_signal, calendar_signal_by_date
from meancross.operators.disorder import drop_out_of_order
from meancross.operators.keys import estimate_num_partitions
from meancross.operators.lifetimes import lifetime_signal
from meancross.operators.moving import SIGNAL_COLUMNS, row_signal
from meancross.operators.sweep import INTERVAL_COLUMNS
from meancross.series import PER_SYMBOL, Lengths, Series, require_positive
from meancross.sinks.files import write_log, write_table
from meancross.sources.inputs import open_bars
from meancross.sources.lines import LINE_KEY

log = logging.getLogger(__name__)


def run_row_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    time: str = "tick",
) -> DataFrame:
    """Flag rows where the `short`-row average close exceeds the `long`-row average, per symbol in arrival order."""
    return _run_row_signal(
        spark, source, output, Lengths(short, long), PER_SYMBOL, time
    )


def run_global_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    time: str = "tick",
) -> DataFrame:
    """Compute the row signal over the entire input as a single series, ignoring symbols."""
    return _run_row_signal(spark, source, output, Lengths(short, long), (), time)


def _run_row_signal(
    spark: SparkSession,
    source: str,
    output: str,
    lengths: Lengths,
    keys: tuple[str, ...],
    time: str,
) -> DataFrame:
    bars, arrival_cols = open_bars(spark, source, time)
    signals = row_signal(
        filter_valid_ticks(bars, time), Series(keys, arrival_cols), lengths
    )
    return write_table(
        signals.select(*arrival_cols, *keys, time, *SIGNAL_COLUMNS), output
    )


def run_file_signal(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Quarantine invalid raw bar lines and compute the per-symbol row signal on the rest in line order.

    Writes the `bars`, `quarantine` and `signals` tables under `output`.
    """
    lengths = Lengths(short, long)
    bars, rejected = sort_out_lines(spark, source, output)
    flagged = row_signal(bars, Series(PER_SYMBOL, LINE_KEY), lengths)
    signals = write_table(
        flagged.select(*LINE_KEY, "symbol", "epoch_s", *SIGNAL_COLUMNS),
        f"{output}/signals",
    )
    log.info(
        "Run finished: %d signals written, %d lines quarantined",
        signals.count(),
        rejected.count(),
    )
    return signals


def run_signal_log(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Write the per-symbol row signal of epoch-second bars as a text log, two labelled lines per signal.

    Under `output`, the text files go to `log`, and the `lines` table stores the same lines with their arrival order.
    """
    lengths = Lengths(short, long)
    bars, arrival_cols = open_bars(spark, source, "epoch_s")
    line_exprs = {
        "signal_line": signal_line("epoch_s"),
        "means_line": means_line("epoch_s"),
    }
    signals = row_signal(usable_days(bars), Series(PER_SYMBOL, arrival_cols), lengths)
    lines = write_table(
        signals.withColumns(line_exprs).select(*arrival_cols, *line_exprs),
        f"{output}/lines",
    )
    write_log(lines, list(line_exprs), f"{output}/log")
    return lines


def run_calendar_signal(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Write each symbol's signal for every day in date order, using windows of `short` and `long` calendar days."""
    lengths = Lengths(short, long)
    bars, _ = open_bars(spark, source, "epoch_s")
    return write_table(calendar_signal_by_date(usable_days(bars), lengths), output)


def run_archive_signal(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Compute the calendar signal for an archive whose `date_text` is formatted as `yyyy-MM-dd`.

    Under `output`, results go to the `signals` table and rows with invalid dates go to `quarantine`.
    """
    lengths = Lengths(short, long)
    bars = quarantine_invalid_dates(
        spark.read.parquet(source), parse_iso_date("date_text"), f"{output}/quarantine"
    )
    return write_table(
        calendar_signal(bars.filter(is_finite("close_price")), lengths),
        f"{output}/signals",
    )


def run_snapshot_signal(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Compute the signal of a single series as validity intervals, using windows of `short` and `long` ticks."""
    lengths = Lengths(short, long)
    bars, _ = open_bars(spark, source, "tick")
    return write_table(lifetime_signal(filter_valid_ticks(bars), (), lengths), output)


def run_lifetime_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    tick_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Compute each symbol's lifetime signal from its in-order epoch-second bars, using ticks of `tick_seconds`.

    Interval bounds are dates if a tick is a whole number of days, and timestamps otherwise.
    """
    lengths = Lengths(short, long)
    require_positive(tick_seconds=tick_seconds)
    bars, arrival_cols = open_bars(spark, source, "epoch_s")
    in_order_bars = drop_out_of_order(
        usable_days(bars), Series(PER_SYMBOL, arrival_cols), "epoch_s"
    )
    ticks = in_order_bars.withColumn("tick", floor_div("epoch_s", tick_seconds))
    signals = lifetime_signal(
        ticks, PER_SYMBOL, lengths, tasks=estimate_num_partitions(bars)
    )
    from_epoch = F.timestamp_seconds if tick_seconds % DAY_SECONDS else utc_date
    return write_table(
        signals.withColumns(
            {c: from_epoch(F.col(c) * tick_seconds) for c in INTERVAL_COLUMNS}
        ),
        output,
    )


def run_adjusted_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    *,
    actions: str,
) -> DataFrame:
    """Compute the row signal over daily closes adjusted for the splits and dividends in the `actions` table."""
    lengths = Lengths(short, long)
    closes = adjusted_closes(
        get_latest_daily_records(
            get_daily_close_candidates(spark.read.parquet(source))
        ),
        spark.read.parquet(actions),
    )
    signals = drop_null_signals(with_daily_signal(closes, lengths, value="adj_close"))
    return write_table(signals.select(*closes.columns, *SIGNAL_COLUMNS), output)


def run_portfolio(
    spark: SparkSession, source: str, output: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Backtest holding all symbols with a daily buy signal, and write daily holdings, entries, equity and drawdown."""
    lengths = Lengths(short, long)
    return write_table(
        portfolio(
            with_daily_signal(get_daily_closes(spark.read.parquet(source)), lengths)
        ),
        output,
    )
