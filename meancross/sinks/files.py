"""One-off file outputs. Each writes to a new directory and fails if the path already exists."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.folders import Folder, literal_path
from meancross.schemas import CSV_DIALECT, CSV_HEADER, QUOTED_MARKER, bar_columns
from meancross.session import get_shuffle_partitions

# Multiline CSV files are not splittable on read, so cap their size.
MAX_ROWS_PER_CSV_FILE = 5_000_000
# Spark pads part file numbers to five digits; with more tasks, file names would not sort in partition order.
MAX_ORDERED_TASKS = 100_000


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_ordered_write_partitions(spark: SparkSession) -> int:
    """Return the partition count for a write whose file names must follow the sort order."""
    return min(get_shuffle_partitions(spark), MAX_ORDERED_TASKS)


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` so that output files sorted by name cover ascending ranges."""
    return df.repartitionByRange(get_ordered_write_partitions(df.sparkSession), *order)


def sort_for_write(
    df: DataFrame, order: Sequence[str], allow_coalesce: bool = False
) -> DataFrame:
    """Sort rows so that the output files, read in name order, are globally sorted by `order`.

    The input is scanned twice, first to sample range boundaries, so cache it if it is expensive to compute.
    With `allow_coalesce`, adaptive query execution may coalesce adjacent partitions to avoid small files.
    """
    if allow_coalesce and get_shuffle_partitions(df.sparkSession) <= MAX_ORDERED_TASKS:
        return df.orderBy(*order)
    return range_partition(df, order).sortWithinPartitions(*order)


def read_first_files(df: DataFrame, min_rows: int) -> DataFrame:
    """Read enough files of a sorted Parquet table, in name order, to cover its first `min_rows` rows."""
    reader = df.sparkSession.read.schema(df.schema)
    num_files = 1
    paths = [literal_path(unquote(uri)) for uri in sorted(df.inputFiles())]
    while (
        num_files < len(paths) and reader.parquet(*paths[:num_files]).count() < min_rows
    ):
        num_files *= 4
    return reader.parquet(*paths[:num_files])


def write_bar_csv(bars: DataFrame, path: str, time: str = "epoch_s") -> None:
    """Write bars as seven-column UTF-8 CSV files with headers, preserving full precision and exact symbols."""
    columns = [
        F.col(column).alias(label)
        for column, label in zip(bar_columns(time), CSV_HEADER)
    ]
    bars.select(*columns).write.options(
        **CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE,
    ).csv(path)
    Folder(bars.sparkSession, path).touch(QUOTED_MARKER)


def write_log(df: DataFrame, line_columns: Sequence[str], path: str) -> None:
    """Write each row's `line_columns` as consecutive lines in UTF-8 text files."""
    df.select(F.concat_ws("\n", *line_columns)).write.text(path)
