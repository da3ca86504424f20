"""Apply user-defined Python functions to row windows and calendar windows.

Spark builds the windows and passes them to the function as NumPy arrays, one Arrow batch at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meancross.functions.arrow import list_udf, to_readonly_numpy, rebatch_by_group
from meancross.functions.times import DAY_SECONDS, floor_div
from meancross.operators.calendar import partition_by_window_runs
from meancross.operators.positions import number_rows
from meancross.operators.segments import ROW_NO, with_window_columns
from meancross.series import PER_SYMBOL, Series, require_positive

Reducer = Callable[[np.ndarray], np.ndarray]
TableFunction = Callable[[Mapping[str, np.ndarray]], Iterable[tuple]]
CalendarFunction = Callable[[np.ndarray, np.ndarray, int], float | None]


def sliding_reduce(
    bars: DataFrame,
    series: Series,
    length: int,
    reducers: Mapping[str, Reducer],
    value: str = "close_price",
) -> DataFrame:
    """Add one double column per reducer to every bar that completes a window of `length` bars.

    A reducer receives a matrix with one window per row, oldest value first, and returns one number per row.
    Use `as_reducer` to wrap a function that takes a single window.
    """
    require_positive(length=length)

    def collect_window_values(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "_values", F.collect_list(value).over(window.rowsBetween(1 - length, 0))
        )

    def as_udf(reducer: Reducer) -> Callable:
        def reduce_batch(windows: pa.Array) -> pa.Array:
            return pa.array(
                reducer(np.asarray(windows.flatten()).reshape(-1, length)), pa.float64()
            )

        return F.arrow_udf(reduce_batch, "double")

    windows_df = with_window_columns(
        bars, series, collect_window_values, before=length - 1
    ).filter(F.col(ROW_NO) >= length)
    result_columns = {
        name: as_udf(reducer)("_values") for name, reducer in reducers.items()
    }
    return windows_df.withColumns(result_columns).drop("_values")


def as_reducer(agg_func: Callable[[np.ndarray], float]) -> Reducer:
    """Wrap a function that aggregates a single window as a reducer for `sliding_reduce`."""
    return lambda windows: np.array(
        [agg_func(window) for window in windows], np.float64
    )


def strided_apply(
    rows: DataFrame,
    series: Series,
    size: int,
    stride: int,
    function: TableFunction,
    schema: str,
) -> DataFrame:
    """Call `function` on windows of `size` rows that advance by `stride`, and emit the rows it returns.

    The function receives the window's non-key columns by name, oldest row first, and returns tuples matching
    `schema`. The result has the keys, a 1-based `window_no`, and those fields. Incomplete windows are dropped.
    """
    require_positive(size=size, stride=stride)
    value_columns = [name for name in rows.columns if name not in series.keys]
    udf = list_udf(
        lambda *arrays: list(function(dict(zip(value_columns, arrays)))),
        f"array<struct<{schema}>>",
    )
    offset = F.col(ROW_NO) - 1
    first = F.greatest(floor_div(offset - size, stride) + 2, F.lit(1))
    last = floor_div(offset, stride) + 1
    return (
        number_rows(rows, series)
        .withColumn(
            "window_no", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .groupBy(*series.keys, "window_no")
        .agg(
            F.sort_array(F.collect_list(F.struct(ROW_NO, *value_columns))).alias(
                "_window"
            )
        )
        .filter(F.size("_window") == size)
        .select(
            *series.keys,
            "window_no",
            F.inline(udf(*(F.col("_window")[name] for name in value_columns))),
        )
    )


def calendar_apply(
    bars: DataFrame,
    days: int,
    function: CalendarFunction,
    output_column: str,
    keys: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Return one row per key and non-empty daily window, with `n_bars` and the function's result in `output_column`."""
    return apply_to_windows(bars, days, {output_column: function}, keys)


def apply_to_windows(
    bars: DataFrame,
    days: int,
    functions: Mapping[str, CalendarFunction],
    keys: Sequence[str] = PER_SYMBOL,
    predicate: Column | bool = True,
) -> DataFrame:
    """Compute `n_bars` and one double column per function for each key's daily windows with a bar matching `predicate`.

    Each function receives the times and closes of all the window's bars, read-only and in time order, and the window's
    end. Times are epoch seconds. Spark groups and sorts the bars by run of consecutive windows, and each window is an
    array view into its run, so a bar is stored once per run rather than once per overlapping window.
    """
    flagged_df = bars.select(
        *keys,
        "epoch_s",
        "close_price",
        F.lit(predicate).eqNullSafe(True).alias("_wanted"),
    )
    run_keys = [*keys, "_run"]
    sort_columns = ["epoch_s", "close_price"]
    is_run_start = (
        F.row_number().over(Window.partitionBy(*run_keys).orderBy(*sort_columns)) == 1
    )
    result_ddl = ", ".join(
        ["result_date date", "n_bars long", *(f"{name} double" for name in functions)]
    )
    schema = StructType(
        [*flagged_df.schema[: len(keys)], *StructType.fromDDL(result_ddl)]
    )

    def apply_to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in rebatch_by_group(batches, "_opens"):
            starts, stops, end_days = _window_offsets(runs, days)
            times, closes = to_readonly_numpy(runs["epoch_s"]), to_readonly_numpy(
                runs["close_price"]
            )
            windows = list(
                zip(
                    map(slice, starts.tolist(), stops.tolist()),
                    (end_days * DAY_SECONDS).tolist(),
                )
            )
            results = [
                pa.array(
                    (
                        function(times[row_slice], closes[row_slice], end)
                        for row_slice, end in windows
                    ),
                    pa.float64(),
                )
                for function in functions.values()
            ]
            key_arrays = [column.take(starts) for column in runs.columns[: len(keys)]]
            dates = pa.array(end_days.astype(np.int32), pa.date32())
            yield from pa.table(
                [*key_arrays, dates, stops - starts, *results], schema.names
            ).to_batches()

    runs_df = (
        partition_by_window_runs(flagged_df, days, keys)
        .drop("_first")
        .withColumn("_opens", is_run_start)
    )
    return runs_df.sortWithinPartitions(*run_keys, *sort_columns).mapInArrow(
        apply_to_runs, schema
    )


def _window_offsets(
    runs: pa.Table, days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching window's start and stop offsets and end day in sorted `partition_by_window_runs` output."""
    is_run_start, first_end_day, windows_per_run = (
        np.asarray(runs[name]) for name in ("_opens", "_run", "_pace")
    )
    # Map all runs onto one timeline of days, spaced so that no window overlaps another run.
    spacing = days + int(windows_per_run.max())
    run_starts = np.flatnonzero(is_run_start)
    timeline = (
        (np.cumsum(is_run_start) - 1) * spacing
        + np.asarray(runs["epoch_s"]) // DAY_SECONDS
        - first_end_day
    )
    run_index, day_offset = np.nonzero(
        np.arange(windows_per_run.max()) < windows_per_run[run_starts, None]
    )
    starts, stops = (
        np.searchsorted(timeline, run_index * spacing + day_offset - lookback)
        for lookback in (days, 0)
    )
    cumulative_matches = np.concatenate([[0], np.cumsum(np.asarray(runs["_wanted"]))])
    has_match = cumulative_matches[starts] < cumulative_matches[stops]
    return (
        starts[has_match],
        stops[has_match],
        (first_end_day[run_starts][run_index] + day_offset)[has_match],
    )
