"""Jobs that generate, validate, convert and export bars."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.functions.prices import round_to_long
from meancross.functions.times import midnight_epoch, parse_archive_date
from meancross.operators.bars import select_epoch_closes
from meancross.operators.calendar import with_list_summary, collect_window_lists
from meancross.schemas import bar_columns, bar_schema
from meancross.scratch import cached
from meancross.sinks.files import sort_for_write, write_bar_csv, write_table
from meancross.sources.inputs import is_quoted, open_lines
from meancross.sources.lines import LINE_KEY, check_lines
from meancross.sources.synthetic import (
    DEFAULT_ROWS,
    generate_multi_symbol_bars,
    generate_single_symbol_bars,
)
from meancross.sources.tables import read_exported_csv


class ParsedLines(NamedTuple):
    """Valid lines parsed into typed bars, and rejected lines with their rejection reasons."""

    bars: DataFrame
    rejected: DataFrame


def generate_bars(
    spark: SparkSession, output: str, rows: int = DEFAULT_ROWS, seed: int = 0
) -> DataFrame:
    """Write `rows` reproducible random bars for one symbol as CSV, and return the data read back from the files."""
    write_bar_csv(generate_single_symbol_bars(spark, rows, seed), output, "tick")
    return read_exported_csv(spark, output, bar_schema("tick"), line_breaks=False)


def generate_feed(
    spark: SparkSession,
    output: str,
    symbols: Sequence[str] | DataFrame,
    ticks: int,
    seed: int = 0,
) -> DataFrame:
    """Write reproducible random bars for every symbol and tick as CSV files ordered by tick, and return the bars."""
    if not isinstance(symbols, DataFrame):
        symbols = spark.createDataFrame(
            [(symbol,) for symbol in symbols], "symbol string"
        )
    bars = generate_multi_symbol_bars(symbols, ticks, seed)
    write_bar_csv(bars, output, "tick")
    return bars


def export_bars(
    spark: SparkSession, source: str, output: str, time: str = "epoch_s"
) -> DataFrame:
    """Export a bar table losslessly as CSV with headers, and return the data read back from the files."""
    write_bar_csv(spark.read.parquet(source), output, time)
    return read_exported_csv(spark, output, bar_schema(time))


def export_archive(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export an archive with string dates as time-sorted epoch-second CSV files, and return the exported bars.

    Under `output`, the CSV files go to `bars` and rows with invalid dates go to the `quarantine` table.
    Volumes are rounded to integers, as the other jobs require; non-finite or out-of-range volumes become null.
    """
    archive = spark.read.parquet(source)
    valid_rows = quarantine_invalid_dates(
        archive, parse_archive_date("date_text"), f"{output}/quarantine"
    )
    bars = valid_rows.withColumn("volume", round_to_long("volume")).select(
        *bar_columns()
    )
    # Add a row ID to avoid skew: range partitioning on time alone would send all of a busy day to one task.
    bars_with_id = bars.withColumn("place", F.monotonically_increasing_id())
    write_bar_csv(sort_for_write(bars_with_id, ["epoch_s", "place"]), f"{output}/bars")
    return bars


def export_windows(
    spark: SparkSession, source: str, output: str, days: int = 50
) -> DataFrame:
    """Write each symbol's daily windows as arrays of (time, close) with summaries, and return the summaries."""
    windows = with_list_summary(
        collect_window_lists(select_epoch_closes(spark.read.parquet(source)), days)
    )
    return write_table(
        windows.withColumn("bars", F.arrays_zip("bars.epoch_s", "bars.close_price")),
        output,
    ).drop("bars")


def quarantine_invalid_dates(
    archive: DataFrame, date: Column, quarantine_path: str
) -> DataFrame:
    """Write rows with a null `date` to `quarantine_path`, and return the rest with `epoch_s` derived from `date`."""
    archive.filter(date.isNull()).write.parquet(quarantine_path)
    return archive.withColumn("epoch_s", midnight_epoch(date)).filter(
        F.col("epoch_s").isNotNull()
    )


def sort_out_lines(spark: SparkSession, source: str, output: str) -> ParsedLines:
    """Strictly parse raw bar lines into the `bars` and `quarantine` tables, both with source file and line number."""
    is_rejected = F.col("reason").isNotNull()
    checked = check_lines(open_lines(spark, source), is_quoted(spark, source))
    with cached(
        checked.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    ) as lines:
        accepted = lines.filter(~is_rejected).select(*LINE_KEY, *bar_columns())
        rejected = lines.filter(is_rejected).select(*LINE_KEY, "line_text", "reason")
        return ParsedLines(
            write_table(accepted, f"{output}/bars"),
            write_table(rejected, f"{output}/quarantine"),
        )
