"""Operators based on row position within a series: numbering, skipping, pairing and top-N."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meancross.functions.times import floor_div
from meancross.operators.keys import null_safe_join, sort_key
from meancross.operators.segments import ROW_NO, with_window_columns
from meancross.scratch import materialize
from meancross.series import Series, require_positive

RANK = "rank"


def number_rows(rows: DataFrame, series: Series) -> DataFrame:
    """Add `row_no`, a consecutive 1-based row number within each series."""
    return with_window_columns(rows, series, lambda numbered_df, _: numbered_df)


def last_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the last `count` rows of each series, with `rank` 1 on the final row."""
    return top_n_per_key(
        rows, series.keys, [F.desc(name) for name in series.order], count
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key in the given order, with a 1-based `rank`.

    Each input partition shuffles at most `count` rows per key, so hot keys do not cause skew.
    """
    require_positive(count=count)
    if not keys:
        rows = rows.orderBy(*order).limit(count)
    elif count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # At or below this threshold, Spark applies the per-partition limit automatically.
        tagged_df = rows.withColumn("_task", F.spark_partition_id())
        rows = _rank_and_limit(tagged_df, [*keys, "_task"], order, count).drop("_task")
    return _rank_and_limit(rows, keys, order, count)


def _rank_and_limit(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(RANK, rank).filter(F.col(RANK) <= count)


def skip_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Drop the first `count` rows of each series.

    The sort key of the last row to drop is used as a cutoff, which avoids numbering the remaining rows.
    """
    if count == 0:
        return rows
    order_key = sort_key(series.order)
    last_dropped_df = top_n_per_key(rows, series.keys, series.order, count).filter(
        F.col(RANK) == count
    )
    if not series.keys:
        return rows.filter(order_key > last_dropped_df.select(order_key).scalar())
    cutoffs_df = materialize(
        last_dropped_df.select(*series.keys, order_key.alias("_last_dropped"))
    )
    return (
        null_safe_join(rows, cutoffs_df, series.keys)
        .filter(order_key > F.col("_last_dropped"))
        .drop("_last_dropped")
    )


def tumbling_pairs(rows: DataFrame, series: Series) -> DataFrame:
    """Pair rows 1 and 2, 3 and 4, and so on, as `pair_no` and the structs `first` and `second`.

    An unpaired last row is dropped.
    """
    value_columns = [name for name in rows.columns if name not in series.keys]

    def add_previous_row(numbered_df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_columns = [
            F.lag(name).over(window).alias(name) for name in value_columns
        ]
        return numbered_df.withColumn("first", F.struct(*lagged_columns))

    is_second_in_pair = F.col(ROW_NO) == 2 * F.col("pair_no")
    return (
        with_window_columns(rows, series, add_previous_row, before=1)
        .withColumn("pair_no", floor_div(ROW_NO, 2))
        .filter(is_second_in_pair)
        .select(
            *series.keys, "pair_no", "first", F.struct(*value_columns).alias("second")
        )
    )


def zip_by_row_number(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `left` and `right` on the series keys and row number.

    Both inputs must come from `number_rows`. The result has the keys, `row_no`, and each side's other columns
    as the structs `left` and `right`. Unmatched rows from the longer side are dropped.
    """
    join_keys = [*keys, ROW_NO]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*join_keys, F.struct(*df.drop(*join_keys).columns).alias(name))

    return null_safe_join(
        pack_values(left, "left"), pack_values(right, "right"), join_keys
    )
