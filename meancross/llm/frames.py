"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meancross.llm.texts import BLOCK_SIZE, blocks

MAX_BROADCAST_BYTES = 32 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Sequence],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, replacing existing columns with the same names.

    `compute` receives the `input_cols` of a block of rows as Arrow arrays and returns one array per output column.
    The first input, a string or list column, determines the number of rows per block. Does not shuffle.
    """
    new_fields = StructType.fromDDL(output_ddl)
    names = [name.lower() for name in df.columns]
    new_names = {name.lower() for name in new_fields.names}
    input_indices = [names.index(name.lower()) for name in input_cols]
    retained_indices = [i for i, name in enumerate(names) if name not in new_names]
    renamed = df.toDF(*(f"_{i}" for i in range(len(names))))
    renamed = renamed.withColumns(
        {n: F.col(n).cast("string") for n, dtype in renamed.dtypes if dtype == "void"}
    )
    schema = StructType([*(renamed.schema[i] for i in retained_indices), *new_fields])

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, input_indices[0], block_size):
            results = compute(*block.select(input_indices).columns)
            yield pa.record_batch(
                [*block.select(retained_indices).columns, *results], names=schema.names
            )

    return renamed.mapInArrow(add_columns, schema).toDF(
        *(df.columns[i] for i in retained_indices), *new_fields.names
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its measured size fits `max_bytes`; otherwise joins shuffle."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` rows with the highest `n`, using a cutoff. Top-k would send that many rows per partition."""
    histogram = counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).collect()
    cumulative_counts = accumulate(row["count"] for row in histogram)
    valid_cutoffs = [
        row["n"] for row, total in zip(histogram, cumulative_counts) if total <= limit
    ]
    return counts.filter(F.col("n") >= min(valid_cutoffs, default=math.inf))


def sample_by_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest 64-bit `row_hash`, ordered by hash and then by all columns.

    A plain top-k would send `max_rows` from every partition to one task. To avoid this, hashes are first counted in
    log2 buckets, and only the lowest buckets needed to reach `max_rows` (at most about twice that many) are sorted.
    """
    hash_bucket = F.floor(F.log2(row_hash + 2.0**63 + 1))
    counts = sorted(df.groupBy(hash_bucket).count().collect())
    cumulative_counts = accumulate(count for _, count in counts)
    valid_cutoffs = [
        bucket
        for (bucket, _), total in zip(counts, cumulative_counts)
        if total >= max_rows
    ]
    return (
        df.filter(hash_bucket <= min(valid_cutoffs, default=64))
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def balanced_sample(df: DataFrame, is_positive: Column, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by row hash, splitting the limit equally between positive and negative rows."""
    row_hash = F.xxhash64(*df.columns)
    positive, negative = (
        sample_by_hash(df.filter(c), row_hash, max_rows // 2)
        for c in (is_positive, ~is_positive)
    )
    return positive.unionByName(negative)
