"""Streaming sources that monitor a directory for new CSV or Parquet files of bars."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meancross.folders import Folder, literal_path
from meancross.schemas import bar_columns, bar_schema
from meancross.scratch import cached
from meancross.series import require_positive
from meancross.sources.inputs import is_quoted
from meancross.sources.landing import (
    SPLIT,
    file_id,
    piece_no,
    split_lines,
    whole_file_lines,
)
from meancross.sources.lines import line_parser
from meancross.sources.tables import PARQUET_FILES_PER_BATCH, read_table_stream

CSV_FILES_PER_BATCH = 2
CSV_NAMES = "*.[cC][sS][vV]{,.gz,.bz2}"
FIRST_PIECE = re.compile(r"(/file_id=-?\d+)/piece=0/[^/]*$")
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LINE_SCHEMA = "seq long, file_id long, line_no long, line_text string"
# Number of low-order bits of `seq` reserved for numbering lines within a batch.
LINE_BITS = 36
# Spark would not split files up to this size across tasks anyway.
SMALL_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame, `arrivals`, with a context manager, `open`, that loads each micro-batch's rows.

    Rows are fetched from the source once, however often a job reads them. `template` defines their schema.
    """

    arrivals: DataFrame
    open: Callable[[DataFrame, int], AbstractContextManager[DataFrame]]
    template: DataFrame

    @classmethod
    def of(cls, source: "DataFrame | Feed") -> "Feed":
        """Wrap a streaming DataFrame in a feed, or return an existing feed unchanged."""
        return (
            source
            if isinstance(source, Feed)
            else cls(source, lambda batch_df, _: cached(batch_df), source)
        )

    @property
    def spark(self) -> SparkSession:
        """The feed's Spark session."""
        return self.arrivals.sparkSession

    @property
    def schema(self) -> StructType:
        """The schema of the feed's rows."""
        return self.template.schema

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a feed that applies a row-wise transformation, such as a filter, to every batch."""

        @contextmanager
        def open_transformed(batch_df: DataFrame, batch_no: int) -> Iterator[DataFrame]:
            with self.open(batch_df, batch_no) as df:
                yield func(df)

        return replace(self, open=open_transformed, template=func(self.template))


def read_parquet_feed(
    spark: SparkSession,
    path: str,
    time: str = "epoch_s",
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> Feed:
    """Stream bars, including `seq`, from Parquet files in a directory that may initially be empty."""
    require_positive(files_per_batch=files_per_batch)
    schema = StructType([StructField("seq", LongType()), *bar_schema(time)])
    return Feed.of(read_table_stream(spark, path, schema, files_per_batch))


def read_csv_feed(
    spark: SparkSession,
    path: str,
    time: str = "epoch_s",
    files_per_batch: int = CSV_FILES_PER_BATCH,
    read_once: bool = False,
) -> Feed:
    """Stream parsed lines, skipping headers, from `.csv` files in a directory that may initially be empty.

    Each row has `file_id`, `line_no`, `line_text`, the columns added by `parse_lines`, and a `seq` that increases
    in arrival order. Spark streams only file metadata, oldest first, so a batch always contains whole files.
    These are then loaded with a batch read, which splits large files across tasks. Set `read_once` if the job
    scans each batch only once, to skip caching batches of small files.
    """
    require_positive(files_per_batch=files_per_batch)
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": CSV_NAMES,
        "maxFilesPerTrigger": files_per_batch,
    }
    files_df = spark.readStream.load(
        path, "binaryFile", FILE_SCHEMA, maxCachedFiles=0, **options
    )
    files_df = files_df.select(
        F.unix_millis("modificationTime"), "_metadata.file_path", "path", "length"
    )
    parsers = {quoted: line_parser(time, quoted) for quoted in (False, True)}
    template = parsers[False](spark.createDataFrame([], LINE_SCHEMA))

    @contextmanager
    def open_files(batch_df: DataFrame, batch_no: int) -> Iterator[DataFrame]:
        files = sorted(batch_df.collect())
        parse = parsers[is_quoted(spark, path)]
        with ExitStack() as caches:
            lines = _read_in_arrival_order(
                spark, files, parse, batch_no << LINE_BITS, caches, read_once
            )
            yield lines.filter("line_no > 1").selectExpr(*template.columns)

    return Feed(files_df, open_files, template)


def csv_bars(lines: DataFrame, time: str = "epoch_s") -> DataFrame:
    """Project rows from `read_csv_feed` to the columns returned by `read_parquet_feed`."""
    return lines.select("seq", *bar_columns(time))


def _read_in_arrival_order(
    spark: SparkSession,
    files: Sequence[Row],
    parse: Callable[[DataFrame], DataFrame],
    first_seq: int,
    caches: ExitStack,
    read_once: bool,
) -> DataFrame:
    """Read and parse a batch's files, adding `file_id`, `line_no` and `seq`. `files` must be sorted oldest first."""
    if not files or not all(_is_small_file(spark, file) for file in files):
        lines = parse(
            split_lines(
                spark,
                [literal_path(FIRST_PIECE.sub(r"\1", file.path)) for file in files],
            )
        )
        return _number_lines_by_split(caches.enter_context(cached(lines)), first_seq)
    # A file cannot have more lines than bytes, so reserve one sequence number per byte.
    seq_offsets = accumulate((file.length for file in files), initial=first_seq - 1)
    offset_map = F.create_map(
        *(
            F.lit(value)
            for file, offset in zip(files, seq_offsets)
            for value in (file.file_path, offset)
        )
    )
    lines = whole_file_lines(
        spark,
        [literal_path(file.path) for file in files],
        seq=offset_map[F.col("_path")],
    )
    lines = parse(lines.withColumn("seq", F.expr("seq + line_no")))
    if not read_once:
        lines = caches.enter_context(cached(lines))
        # For a batch this small, aggregating in a single partition is faster than shuffling.
        if sum(file.length for file in files) <= SMALL_FILE_BYTES:
            return lines.coalesce(1)
    return lines


def _is_small_file(spark: SparkSession, file: Row) -> bool:
    """Return whether an input file is small, uncompressed and not stored in multiple pieces."""
    if file.length > SMALL_FILE_BYTES or not file.path.lower().endswith(".csv"):
        return False
    if FIRST_PIECE.search(file.path):
        return Folder(spark, FIRST_PIECE.sub(r"\1", file.path)).size() == file.length
    return "/file_id=" not in file.path


def _number_lines_by_split(lines: DataFrame, first_seq: int) -> DataFrame:
    """Add `file_id`, `line_no` and `seq` to a batch's cached lines, using the line count of each input split."""
    splits = (
        lines.groupBy(*SPLIT, "_arrived")
        .agg(F.min("_row").alias("first_row"), F.count("*").alias("n_lines"))
        .select(file_id().alias("file_id"), piece_no().alias("piece"), "*")
        .toArrow()
        .to_pylist()
    )
    arrival_keys = {
        split["file_id"]: (split["_arrived"], split["_path"])
        for split in splits
        if split["piece"] == 0
    }
    splits.sort(
        key=lambda split: (
            arrival_keys[split["file_id"]],
            split["piece"],
            split["_offset"],
        )
    )
    line_counts, next_seq = Counter(), first_seq
    for split in splits:
        split["to_seq"] = next_seq - split["first_row"]
        split["to_line_no"] = line_counts[split["file_id"]] + 1 - split["first_row"]
        line_counts[split["file_id"]] += split["n_lines"]
        next_seq += split["n_lines"]

    int_fields = [
        (name, pa.int64()) for name in ("_offset", "file_id", "to_seq", "to_line_no")
    ]
    split_offsets = pa.Table.from_pylist(
        splits, pa.schema([("_path", pa.string()), *int_fields])
    )
    joined_df = lines.join(
        F.broadcast(lines.sparkSession.createDataFrame(split_offsets)), SPLIT
    )
    return joined_df.withColumns(
        {name: F.col("_row") + F.col(f"to_{name}") for name in ("seq", "line_no")}
    )
