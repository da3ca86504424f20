"""Streaming jobs over a feed: a directory, possibly empty at first, that receives bar files in arrival order.

By default, a run processes the available files and stops; a later run with the same output processes only
new files. Use `StreamOptions` to change this behaviour.
"""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meancross.folders import Folder
from meancross.operators.bars import tick_closes, usable_days
from meancross.series import BY_ARRIVAL, WHOLE_FEED, Lengths
from meancross.sources.feeds import Feed, csv_bars, read_csv_feed, read_parquet_feed
from meancross.sources.inputs import PARQUET_MAGIC
from meancross.streaming import (
    calendar_signals,
    cleaning,
    lifetime_signals,
    row_signals,
)
from meancross.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger options for a streaming job."""

    file_format: str = field(
        default="",
        metadata={"help": "csv or parquet; else by the files there, or csv if none"},
    )
    files_per_batch: int = field(
        default=0, metadata={"help": "if 0, then 2 CSV files or 1,000 parquet files"}
    )
    every: str = field(
        default="",
        metadata={
            "help": "stay on and look for files this often, such as '10 seconds'"
        },
    )
    end_input: bool = field(
        default=False,
        metadata={"help": "no more files will come: write the last results"},
    )

    def bars(self, spark: SparkSession, source: str, time: str) -> Feed:
        """Read `source` as a stream of bars, each with its sequence number `seq`."""
        is_parquet = (
            not self.file_format
            and Folder(spark, source).peek(len(PARQUET_MAGIC)) == PARQUET_MAGIC
        )
        reader_options = (
            {"files_per_batch": self.files_per_batch} if self.files_per_batch else {}
        )
        if is_parquet or self.file_format == "parquet":
            return read_parquet_feed(spark, source, time, **reader_options)
        if self.file_format not in ("", "csv"):
            raise ValueError(
                f"the format must be csv or parquet, got {self.file_format}"
            )
        return read_csv_feed(spark, source, time, **reader_options).transform(
            partial(csv_bars, time=time)
        )

    def closes(self, spark: SparkSession, source: str) -> Feed:
        """Read the valid close prices from a tick feed."""
        return self.bars(spark, source, "tick").transform(tick_closes)

    def run(self, job: StreamJob) -> DataFrame:
        """Run a job with the configured trigger and end-of-input options, and return its result."""
        return job.run(self.every, self.end_input)


DEFAULT_STREAM_OPTIONS = StreamOptions()


def follow_row_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append the per-symbol row signal of a tick feed to the `signals` table."""
    lengths = Lengths(short, long)
    return how.run(
        row_signals.row_signal_job(
            how.closes(spark, source), output, BY_ARRIVAL, lengths
        )
    )


def follow_global_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append the row signal of a tick feed, treated as a single series, to the `signals` table."""
    lengths = Lengths(short, long)
    return how.run(
        row_signals.row_signal_job(
            how.closes(spark, source), output, WHOLE_FEED, lengths
        )
    )


def follow_snapshot_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append the lifetime signal of a single-series tick feed to the `signals` table.

    Results for ticks at or after the latest bar are flushed at end of input.
    """
    lengths = Lengths(short, long)
    return how.run(
        lifetime_signals.snapshot_signal_job(how.closes(spark, source), output, lengths)
    )


def follow_crossings(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append a row to the `alerts` table for each per-symbol moving average crossover in a tick feed."""
    lengths = Lengths(short, long)
    return how.run(
        row_signals.crossover_alert_job(
            how.closes(spark, source), output, BY_ARRIVAL, lengths
        )
    )


def follow_latest_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the `board` table with each symbol's latest close and signal from a tick feed."""
    lengths = Lengths(short, long)
    return how.run(
        row_signals.latest_signal_job(how.closes(spark, source), output, lengths)
    )


def follow_calendar_signal(
    spark: SparkSession,
    source: str,
    output: str,
    short: int = 20,
    long: int = 50,
    lateness_s: int = 1,
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append each calendar window of an epoch-second feed to the `signals` table once the watermark closes it."""
    lengths = Lengths(short, long)
    bars = how.bars(spark, source, "epoch_s").transform(usable_days)
    return how.run(
        calendar_signals.watermarked_calendar_job(bars, output, lengths, lateness_s)
    )


def follow_in_order(
    spark: SparkSession,
    source: str,
    output: str,
    time: str = "tick",
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route out-of-order bars (older than their symbol's latest) to the `dropped` table and the rest to `kept`."""
    return how.run(
        cleaning.in_order_job(how.bars(spark, source, time), output, BY_ARRIVAL, time)
    )


def follow_first_seen(
    spark: SparkSession,
    source: str,
    output: str,
    time: str = "epoch_s",
    how: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate a feed, appending the first occurrence of each bar to the `bars` table."""
    return how.run(cleaning.first_seen_job(how.bars(spark, source, time), output, time))
