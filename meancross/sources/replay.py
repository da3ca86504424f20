"""Replay stored tables as streams to backfill streaming jobs.

A replay writes the table to a directory in slices and returns a file stream that reads one slice per micro-batch.
The result is a regular streaming DataFrame, so a job that processes all available input stops after the last slice.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.folders import Folder
from meancross.operators.positions import number_rows
from meancross.operators.segments import ROW_NO
from meancross.scratch import materialize
from meancross.series import Series, require_positive
from meancross.sources.slices import DEFAULT_BATCHES, slice_by_delivery, slice_by_range

SLICE_SPACING_S = 2


def replay(slices: Sequence[DataFrame], path: str) -> DataFrame:
    """Return a stream with one micro-batch per slice, including empty slices, in the given order.

    The file source forms batches by file count, oldest first. Slices are therefore written sequentially, each
    by multiple tasks, and padded with empty files to the same file count. Where the file system supports it,
    their modification times are also spaced apart, in case its timestamp resolution is too coarse to order them.
    """
    spark = slices[0].sparkSession
    folder = Folder(spark, path)
    max_partitions = max(1, *(slice_df.rdd.getNumPartitions() for slice_df in slices))
    files_per_slice = min(max_partitions, spark.sparkContext.defaultParallelism)
    start_time_s = int(time.time())
    for slice_no, slice_df in enumerate(slices):
        slice_dir = f"slice-{slice_no:09d}"
        slice_df.coalesce(files_per_slice).write.option("maxRecordsPerFile", 0).parquet(
            folder.child(slice_dir)
        )
        for file_no in range(
            len(folder.names(f"{slice_dir}/*.parquet")), files_per_slice
        ):
            folder.touch(f"{slice_dir}/empty-{file_no}.parquet")
        for file in folder.names(f"{slice_dir}/*.parquet"):
            folder.set_modified(file, start_time_s + slice_no * SLICE_SPACING_S)
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_slice,
        "maxCachedFiles": 0,
    }
    return spark.readStream.schema(slices[0].schema).options(**options).parquet(path)


def replay_in_order(
    df: DataFrame, path: str, order: str = "seq", batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a table as `batches` micro-batches covering ascending ranges of the `order` column."""
    return replay(slice_by_range(df, order, batches), path)


def replay_deliveries(df: DataFrame, path: str) -> DataFrame:
    """Replay a table with one micro-batch per `delivery`, in ascending order."""
    return replay(list(slice_by_delivery(df).values()) or [df], path)


def replay_copies(
    df: DataFrame,
    path: str,
    copies: int = 1,
    order: str = "seq",
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay a table `copies` times, adding `copy_no` and `replay_no`, the row number across all copies."""
    require_positive(copies=copies)
    numbered_df = materialize(number_rows(df, Series((), (order,))))
    replay_no = (F.col("copy_no") - 1).cast("long") * numbered_df.count() + F.col(
        ROW_NO
    )
    repeated_df = numbered_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    replay_df = repeated_df.select(replay_no.alias("replay_no"), "copy_no", *df.columns)
    return replay_in_order(replay_df, path, "replay_no", batches)
