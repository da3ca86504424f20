"""Helpers for functions that run on Arrow batches in the Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def as_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the rows of an Arrow list column as views of a single NumPy array."""
    values = np.asarray(lists.values)
    offsets = lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def to_readonly_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a read-only NumPy array, so that its views cannot modify it."""
    values = np.asarray(column)
    values.flags.writeable = False
    return values


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_start_col: str
) -> Iterator[pa.Table]:
    """Rebatch a partition so that no group is split. The boolean `group_start_col` marks each group's first row."""
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(
            batch[group_start_col].to_numpy(zero_copy_only=False)
        )
        if len(group_starts) and (buffer or group_starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[-1])])
            buffer, batch = [], batch.slice(group_starts[-1])
        if batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def list_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF over array columns that calls `function` once per row with NumPy array arguments."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(map(function, *map(as_arrays, columns)), arrow_type)

    return F.arrow_udf(process_batch, spark_type)
