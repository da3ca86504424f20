"""Sweep-line aggregation over integer time, shared by calendar windows and event lifetimes.

Values enter a window at some tick and leave it a fixed time later, so a windowed sum is constant on the
intervals `[valid_from, valid_to)` between those ticks. The input is aggregated to one row per key and tick and
windowed in fixed-size time buckets. This bounds the number of rows in a window partition,
regardless of the length or density of a series, with or without keys.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meancross.functions.prices import buy_flag
from meancross.functions.times import floor_div
from meancross.operators.keys import repartition_by_keys
from meancross.series import Lengths

INTERVAL_COLUMNS = ("valid_from", "valid_to")
SUM_COLUMNS = ("short_total", "short_n", "long_total", "long_n")
TIME_BUCKET = "_stretch"
# At this ratio of bucket size to `reach`, about one row in ten is replicated to a second bucket.
BUCKET_TO_REACH_RATIO = 20


class AgeRangeAggregate(NamedTuple):
    """An aggregate that applies `combine` to `column` over rows whose age, in ticks since their start, is in `ages`."""

    column: str
    ages: range
    combine: Callable[[str], Column] = F.sum


@dataclass(frozen=True)
class TimeBuckets:
    """Fixed-size time buckets for windows that extend at most `reach` ticks in either direction."""

    reach: int

    def spread(self, rows: DataFrame, time: str) -> DataFrame:
        """Replicate each row to every bucket within `reach` ticks of its time."""
        first = self._number(F.col(time) - self.reach)
        last = self._number(F.col(time) + self.reach)
        return rows.withColumn(TIME_BUCKET, F.explode(F.sequence(first, last)))

    def keep_own(self, rows: DataFrame, time: str) -> DataFrame:
        """Drop the replicas created by `spread`, keeping each row only in the bucket that contains its time."""
        return rows.filter(F.col(TIME_BUCKET) == self._number(F.col(time))).drop(
            TIME_BUCKET
        )

    def _number(self, time: Column) -> Column:
        return floor_div(time, BUCKET_TO_REACH_RATIO * self.reach)


def sweep_aggregate(
    totals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, AgeRangeAggregate],
    tasks: int | None = None,
) -> DataFrame:
    """Split each key's timeline wherever a value enters or leaves a measure, and evaluate all measures per interval.

    `totals` is pre-aggregated by key and `start`, so all measures on a column must use the same aggregate function:
    sum, min or max. Nulls are ignored. A measure is null on an interval where it has no values, and intervals
    where all measures are null are dropped. Adjacent intervals with equal values are not merged.
    """
    buckets = TimeBuckets(max(measure.ages.stop for measure in measures.values()))
    agg_funcs = {measure.column: measure.combine for measure in measures.values()}
    age = F.col("_age")
    boundaries_df = (
        repartition_by_keys(
            buckets.spread(totals, "start"), [*keys, TIME_BUCKET], tasks
        )
        .withColumn("_age", F.explode(_boundary_ages(measures.values())))
        .filter(age.isNotNull())
        .groupBy(*keys, TIME_BUCKET, (F.col("start") + age).alias("valid_from"))
        .agg(
            *[
                agg_func(F.when(age == 0, F.col(column))).alias(column)
                for column, agg_func in agg_funcs.items()
            ]
        )
    )
    window = Window.partitionBy(*keys, TIME_BUCKET).orderBy("valid_from")
    aggs = [
        agg_func(column)
        .over(window.rangeBetween(1 - ages.stop, -ages.start))
        .alias(name)
        for name, (column, ages, agg_func) in measures.items()
    ]
    intervals_df = boundaries_df.select(
        *keys,
        TIME_BUCKET,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        *aggs,
    )
    return buckets.keep_own(intervals_df, "valid_from").filter(_any_not_null(measures))


def sweep_window_sums(
    totals: DataFrame,
    keys: Sequence[str],
    lengths: Lengths,
    tasks: int | None = None,
    **extra_measures: AgeRangeAggregate,
) -> DataFrame:
    """Compute the four `SUM_COLUMNS` from `total` and `n`, plus any `extra_measures`, using `sweep_aggregate`.

    The long window's sum reuses the short window's and adds the older values, so no value is summed twice.
    """
    measures, sums = dict(extra_measures), {}
    for column in ("total", "n"):
        measures[f"short_{column}"] = AgeRangeAggregate(column, range(lengths.short))
        measures[f"older_{column}"] = AgeRangeAggregate(
            column, range(lengths.short, lengths.long)
        )
        sums[f"short_{column}"] = F.zeroifnull(f"short_{column}")
        sums[f"long_{column}"] = F.zeroifnull(f"short_{column}") + F.zeroifnull(
            f"older_{column}"
        )
    return (
        sweep_aggregate(totals, keys, measures, tasks)
        .withColumns(sums)
        .drop("older_total", "older_n")
    )


def with_signal_from_sums(sums: DataFrame) -> DataFrame:
    """Add both means and `buy` from the four `SUM_COLUMNS`. An empty window has a null mean."""
    means = {
        f"ma_{period}": F.try_divide(f"{period}_total", f"{period}_n")
        for period in ("short", "long")
    }
    return sums.withColumns(means).withColumn("buy", buy_flag())


def explode_intervals(intervals: DataFrame, tick_column: str) -> DataFrame:
    """Explode each interval into one row per tick, storing the tick in `tick_column`."""
    ticks = F.sequence("valid_from", F.col("valid_to") - 1)
    return intervals.withColumn(tick_column, F.explode(ticks)).drop(*INTERVAL_COLUMNS)


def _boundary_ages(measures: Collection[AgeRangeAggregate]) -> Column:
    """Return an array of age 0 and the ages at which a row enters or leaves a measure, null where not applicable."""
    bounds = sorted(
        {age for measure in measures for age in (measure.ages.start, measure.ages.stop)}
        - {0}
    )
    columns_by_age = {
        age: {column for column, ages, _ in measures if age in (ages.start, ages.stop)}
        for age in bounds
    }
    return F.array(
        F.lit(0),
        *(F.when(_any_not_null(sorted(columns_by_age[age])), age) for age in bounds),
    )


def _any_not_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnotnull, columns))
