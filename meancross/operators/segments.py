"""Skew-resistant ordered windows that split long series across tasks.

`Window.partitionBy(symbol)` sorts each symbol in a single task, which becomes a bottleneck when one symbol
dominates the feed or there is no partition key. This module range-partitions such series into segments:

1. Sampling identifies series too long for one task. Their sampled sort keys are the *boundaries* (`_marks`),
   and the rows after one boundary, up to and including the next, form a *cell*.
2. Each row is assigned to a cell using a broadcast search tree of the boundaries, with small nodes. A single
   aggregation gives each cell the cumulative row count, maximum or sum of the preceding cells.
3. Consecutive cells form a segment, and each segment is windowed independently. For sliding frames it also
   receives copies of the neighbouring cells that its frames overlap.

Sampling only affects load balancing: results are exact for any boundaries, and the rows are shuffled once.
The input must be deterministic because it is scanned twice: a narrow projection for statistics, then the full rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meancross.functions.times import floor_div
from meancross.operators.keys import (
    null_safe_join,
    sort_key,
    repartition_by_keys,
    with_key_aggregates,
)
from meancross.scratch import cached
from meancross.series import Series
from meancross.session import get_shuffle_partitions

ROW_NO = "row_no"

MIN_SEGMENT_ROWS_CONF = "spark.meancross.minSegmentRows"
MIN_SEGMENT_ROWS = 1_000
TARGET_SEGMENT_ROWS = 1_000_000
# Streaming repeats the statistics pass in every micro-batch, so it only splits series with more rows than this.
MAX_UNSPLIT_SERIES_ROWS = 100_000
BATCH_ROWS_PER_TASK = 10_000
SEGMENTS_PER_TASK = 4
SEGMENT_TO_OVERLAP_RATIO = 4
BOUNDARIES_PER_SEGMENT = 16
# Segment size grows to stay within this count, keeping the boundaries small enough to broadcast.
MAX_SEGMENTS = 65_536
NODE_BITS = 6
NODE_SIZE = 1 << NODE_BITS

WindowColumns = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class _LongSeries:
    """Series to split: one table row each, with its keys and boundaries (`_marks`). Cell IDs run across all series."""

    table: pa.Table
    segment_rows: int
    tasks: int

    @property
    def first_cells(self) -> np.ndarray:
        """The ID of each series' first cell, followed by the total cell count."""
        return np.cumsum(
            [0, *pc.list_value_length(self.table["_marks"]).to_numpy() + 1]
        )


def size_series_for_batch(
    batch_df: DataFrame, series: Series, state_rows: int
) -> Series:
    """Return `series` with `tasks` sized for the batch plus `state_rows` per key; unchanged if a key must be split."""
    spark = batch_df.sparkSession
    counts_df = batch_df.groupBy(*series.keys).count()
    ((max_rows, total_rows),) = (
        counts_df.selectExpr("max(count)", f"sum(count + {state_rows})")
        .na.fill(0)
        .collect()
    )
    if max_rows > int(
        spark.conf.get(MIN_SEGMENT_ROWS_CONF, str(MAX_UNSPLIT_SERIES_ROWS))
    ):
        return series
    parallelism = min(
        total_rows // BATCH_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return replace(
        series, tasks=max(parallelism, total_rows // TARGET_SEGMENT_ROWS + 1)
    )


def with_series_aggregates(
    rows: DataFrame, same_rows: DataFrame, series: Series, **aggs: Column
) -> DataFrame:
    """Add whole-series aggregates to each row. For long series they are computed from `same_rows`."""
    if not (series.tasks and series.keys):
        return with_key_aggregates(rows, same_rows, series.keys, **aggs)
    return rows.withColumns(
        {name: agg.over(Window.partitionBy(*series.keys)) for name, agg in aggs.items()}
    )


def with_window_columns(
    rows: DataFrame,
    series: Series,
    add_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
    same_rows: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that use at most `before` preceding and `after` following rows in each series.

    `add_columns` receives the rows and an ordered window spec without a frame, and returns them with columns added.
    The rows include `row_no`, the 1-based row number within the whole series, which is kept in the result.
    `same_rows` is an optional cheaper DataFrame with the same key and order values, used for the statistics pass.
    """
    long_series = None
    if not series.tasks:
        with cached(
            (rows if same_rows is None else same_rows).select(
                *series.keys, *series.order
            )
        ) as narrow_df:
            long_series = _find_long_series(narrow_df, series, before + after)
            counts = long_series and _cumulative_cell_aggregates(
                narrow_df, series, long_series, [F.count("*")], F.sum
            )
    if long_series is None:
        unsplit_df, window = _partition_by_series(rows, series)
        return add_columns(
            unsplit_df.withColumn(ROW_NO, F.row_number().over(window).cast("long")),
            window,
        )

    segment_rows = long_series.segment_rows
    cell_start = F.zeroifnull("_before0")
    cell_end = F.col("_through0")
    segments = F.sequence(
        floor_div(cell_start - after, segment_rows),
        floor_div(cell_end + (before - 1), segment_rows),
    )
    cells_df = _assign_cells(rows, series, long_series, counts)
    exploded_df = cells_df.select(
        *rows.columns,
        cell_start.alias("_cell_start"),
        F.explode_outer(segments).alias("_segment"),
    )

    partitioned_df, window = _partition_round_robin(
        exploded_df, series, long_series.tasks
    )
    row_offset = F.first("_cell_start").over(_cumulative_frame(window))
    numbered_df = partitioned_df.withColumn(
        ROW_NO, row_offset + F.row_number().over(window)
    )
    in_own_segment = F.isnull("_segment") | (
        F.col("_segment") == floor_div(F.col(ROW_NO) - 1, segment_rows)
    )
    return (
        add_columns(numbered_df, window)
        .filter(in_own_segment)
        .drop("_cell_start", "_segment", "_task")
    )


def running_max(
    rows: DataFrame, series: Series, value: str, output_column: str
) -> DataFrame:
    """Add the running maximum of `value` per series as `output_column`, including the current row, ignoring nulls."""
    partitioned_df, frame, (prior_max,) = _with_prior_segment_aggregates(
        rows, series, [value], F.max
    )
    return partitioned_df.select(
        *rows.columns,
        F.greatest(F.max(value).over(frame), prior_max).alias(output_column),
    )


def running_sums(rows: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with their running sums per series, including the current row. They must not contain nulls."""
    partitioned_df, frame, prior_sums = _with_prior_segment_aggregates(
        rows, series, columns, F.sum
    )
    sums = {
        name: F.sum(name).over(frame) + F.zeroifnull(prior_sum)
        for name, prior_sum in zip(columns, prior_sums)
    }
    return partitioned_df.withColumns(sums).select(*rows.columns)


def _with_prior_segment_aggregates(
    rows: DataFrame,
    series: Series,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec, list[Column]]:
    """Return the segmented rows, a per-segment cumulative frame, and `agg_func` of each column over prior segments."""
    long_series = None
    if not series.tasks:
        with cached(
            rows.select(*dict.fromkeys([*series.keys, *series.order, *columns]))
        ) as narrow_df:
            if long_series := _find_long_series(narrow_df, series, borrowed_rows=0):
                non_null_df = narrow_df.filter(F.isnotnull(columns[0]))
                cell_aggs = _cumulative_cell_aggregates(
                    non_null_df,
                    series,
                    long_series,
                    list(map(agg_func, columns)),
                    agg_func,
                )
    if long_series is None:
        unsplit_df, window = _partition_by_series(rows, series)
        return unsplit_df, _cumulative_frame(window), [F.lit(None)] * len(columns)

    prior_columns = [f"_before{index}" for index in range(len(columns))]
    segment = floor_div("_cell", BOUNDARIES_PER_SEGMENT).alias("_segment")
    segmented_df = _assign_cells(rows, series, long_series, cell_aggs).select(
        *rows.columns, *prior_columns, segment
    )
    partitioned_df, window = _partition_round_robin(
        segmented_df, series, long_series.tasks
    )
    return (
        partitioned_df,
        _cumulative_frame(window),
        [F.first(name).over(_cumulative_frame(window)) for name in prior_columns],
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _find_long_series(
    rows: DataFrame, series: Series, borrowed_rows: int
) -> _LongSeries | None:
    """Sample range boundaries for series that are too long for one task. Return None if there are no such series."""
    spark = rows.sparkSession
    total_rows = rows.count()
    num_partitions = get_shuffle_partitions(spark)
    segment_rows = max(
        min(total_rows // (SEGMENTS_PER_TASK * num_partitions), TARGET_SEGMENT_ROWS),
        math.ceil(total_rows / MAX_SEGMENTS),
        SEGMENT_TO_OVERLAP_RATIO * borrowed_rows,
        int(spark.conf.get(MIN_SEGMENT_ROWS_CONF, str(MIN_SEGMENT_ROWS))),
    )
    rows_per_task = SEGMENTS_PER_TASK * segment_rows
    if total_rows <= rows_per_task:
        return None

    fraction = min(1.0, BOUNDARIES_PER_SEGMENT / segment_rows)
    boundary_table = (
        rows.select(*series.keys, sort_key(series.order).alias("_mark"))
        .sample(fraction=fraction, seed=0)
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list("_mark")).alias("_marks"))
        .filter(F.size("_marks") > rows_per_task * fraction)
        .toArrow()
    )
    if boundary_table.num_rows == 0:
        return None
    # Use more tasks than the configured shuffle partitions for very large inputs, and fewer for very small ones.
    num_tasks = max(
        min(num_partitions, total_rows // segment_rows), total_rows // rows_per_task
    )
    return _LongSeries(boundary_table.combine_chunks(), segment_rows, num_tasks)


def _assign_cells(
    rows: DataFrame,
    series: Series,
    long_series: _LongSeries,
    cell_aggs: Sequence[pa.Array] = (),
) -> DataFrame:
    """Add each row's `_cell` (null for unsplit series) and the `cell_aggs` values for that cell and the previous one.

    Each search tree level is one broadcast join, which attaches only a single node's boundaries to each row.
    """
    num_levels = math.ceil(
        int(np.diff(long_series.first_cells).max() - 1).bit_length() / NODE_BITS
    )
    df = rows.withColumn("_place", sort_key(series.order))
    for level in reversed(range(num_levels)):
        stride = NODE_SIZE**level
        nodes = _build_tree_level(long_series, stride, () if level else cell_aggs)
        if level == num_levels - 1:
            df = _join_roots(df, series, long_series, nodes).withColumn(
                "_first_cell", F.col("_cell")
            )
        else:
            df = df.join(
                F.broadcast(rows.sparkSession.createDataFrame(nodes)), "_cell", "left"
            )
        df = df.withColumn("_child", F.lit(0))
        for bit in reversed(
            range(pc.max(pc.list_value_length(nodes["_marks"])).as_py().bit_length())
        ):
            is_past_boundary = f"get(_marks, _child + {2**bit - 1}) < _place"
            df = df.withColumn(
                "_child", F.expr(f"_child + IF({is_past_boundary}, {2**bit}, 0)")
            )
        child_aggs = {
            name: F.expr(f"get({name}, _child)") for name in nodes.column_names[2:]
        }
        df = df.withColumns(
            {"_cell": F.expr(f"_cell + _child * {stride}"), **child_aggs}
        ).drop("_marks")
    return df


def _join_roots(
    rows: DataFrame, series: Series, long_series: _LongSeries, roots: pa.Table
) -> DataFrame:
    keys = long_series.table.select(series.keys)
    keyed_roots = pa.table(
        keys.columns + roots.columns, keys.column_names + roots.column_names
    )
    roots_df = F.broadcast(rows.sparkSession.createDataFrame(keyed_roots))
    if series.keys:
        return null_safe_join(rows, roots_df, series.keys, "left")
    # Every row starts at cell 0. Deriving that 0 from the row instead of a literal keeps this a hash join.
    return rows.join(
        roots_df, F.col("_cell") == F.pmod(F.hash(*series.order), F.lit(1)), "left"
    )


def _build_tree_level(
    long_series: _LongSeries, stride: int, cell_aggs: Sequence[pa.Array]
) -> pa.Table:
    """Build the nodes whose children span `stride` cells, each with its first `_cell` and child boundaries `_marks`."""
    first_cells = long_series.first_cells
    cells = np.arange(first_cells[-1])
    series_ids = np.repeat(np.arange(len(first_cells) - 1), np.diff(first_cells))
    position = cells - first_cells[series_ids]
    span = stride * NODE_SIZE
    offsets = np.append(cells[position % span == 0], len(cells))
    splits = cells[
        ((position + 1) % stride == 0)
        & ((position + 1) % span > 0)
        & (cells + 1 < first_cells[series_ids + 1])
    ]
    boundaries = (
        long_series.table["_marks"].chunk(0).flatten().take(splits - series_ids[splits])
    )
    nodes = {
        "_cell": offsets[:-1],
        "_marks": pa.ListArray.from_arrays(
            np.searchsorted(splits, offsets), boundaries
        ),
    }
    for index, agg in enumerate(cell_aggs):
        nodes[f"_before{index}"] = pa.ListArray.from_arrays(
            offsets, agg.take(pa.array(cells - 1, mask=position == 0))
        )
        nodes[f"_through{index}"] = pa.ListArray.from_arrays(offsets, agg)
    return pa.table(nodes)


def _cumulative_cell_aggregates(
    rows: DataFrame,
    series: Series,
    long_series: _LongSeries,
    aggs: list[Column],
    merge_func: Callable[[str], Column],
) -> list[pa.Array]:
    """Evaluate `aggs` per cell and accumulate them within each series using `merge_func`, returning one array each."""
    names = [f"_figure{index}" for index in range(len(aggs))]
    first_cells = long_series.first_cells
    window = Window.partitionBy("_first_cell").orderBy("_cell")
    agg_table = (
        _assign_cells(rows, series, long_series)
        .filter(F.isnotnull("_first_cell"))
        .groupBy("_first_cell", "_cell")
        .agg(*(agg.alias(name) for agg, name in zip(aggs, names)))
        .select("_cell", *(merge_func(name).over(window).alias(name) for name in names))
        .toArrow()
        .sort_by("_cell")
    )
    # Forward-fill empty cells from the last non-empty cell in the same series.
    indices = np.full(first_cells[-1], -1)
    indices[agg_table["_cell"].to_numpy()] = np.arange(agg_table.num_rows)
    indices = np.concatenate(
        [np.maximum.accumulate(chunk) for chunk in np.split(indices, first_cells[1:-1])]
    )
    return [
        agg_table[name].combine_chunks().take(pa.array(indices, mask=indices < 0))
        for name in names
    ]


def _partition_by_series(
    rows: DataFrame, series: Series
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows partitioned by series and their window spec. Each series must be short enough for one task."""
    partitioned_df = (
        repartition_by_keys(rows, series.keys, series.tasks) if series.keys else rows
    )
    return partitioned_df, Window.partitionBy(*series.keys).orderBy(*series.order)


def _partition_round_robin(
    df: DataFrame, series: Series, num_tasks: int
) -> tuple[DataFrame, WindowSpec]:
    """Partition segments round-robin, which balances better than hashing; return the rows and a per-segment window."""
    slot = F.hash(F.lit(0), *series.keys) + F.zeroifnull("_segment")
    partitioned_df = df.withColumn(
        "_task", F.pmod(slot, F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "_task")
    return partitioned_df, Window.partitionBy(
        *series.keys, "_segment", "_task"
    ).orderBy(*series.order)
