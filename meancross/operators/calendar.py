"""Calendar-time windows over bars timestamped in epoch seconds (`epoch_s`).

A daily window ends at a UTC midnight E, is labelled with E's date (`result_date`), and contains the bars
in `[E - long days, E)`. Its short window contains those strictly after `E - (short + 1) days`, which is
exactly the last `short` days for bars timestamped at midnight.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meancross.functions.lists import (
    finite_closes,
    list_sum,
    max_event_time,
    filter_bars_after,
)
from meancross.functions.times import (
    DAY_SECONDS,
    epoch_day_to_date,
    floor_div,
    floor_to,
    utc_date,
    utc_day,
)
from meancross.operators.keys import (
    repartition_by_keys,
    partial_aggregate,
    estimate_num_partitions,
)
from meancross.operators.moving import SIGNAL_COLUMNS
from meancross.operators.positions import top_n_per_key
from meancross.operators.sweep import (
    SUM_COLUMNS,
    AgeRangeAggregate,
    explode_intervals,
    sweep_window_sums,
    with_signal_from_sums,
)
from meancross.scratch import materialize
from meancross.series import DEFAULT_LENGTHS, PER_SYMBOL, Lengths, require_positive
from meancross.sinks.files import get_ordered_write_partitions

RESULT_ORDER = ("result_date", "symbol")
# One task builds a run of consecutive windows, so each day's list is shuffled about twice instead of 50 times.
# Hot keys get shorter runs: about `BARS_PER_RUN` bars across all of a run's windows, with a minimum of one window.
MAX_WINDOWS_PER_RUN, BARS_PER_RUN = 64, 1_000_000
# Ranges of a symbol's windows are hashed into this many buckets, so any set of bucket IDs can be broadcast.
WINDOW_BUCKETS = 2**20


def short_cutoff(window_end_s: Column, lengths: Lengths) -> Column:
    """Return the exclusive lower bound of the short window, in epoch seconds."""
    return window_end_s - (lengths.short + 1) * DAY_SECONDS


def day_totals(
    bars: DataFrame,
    keys: Sequence[str] = PER_SYMBOL,
    max_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate batch or streaming bars to one row per key and UTC day.

    `start` is the end, in epoch days, of the first window covering the day. Bars after midnight are also summed
    separately, because they stay in the short window one day longer. Columns in `max_cols` are aggregated
    with `max`. If `tasks` is set, a day may span several rows of partial totals (see `partial_aggregate`).
    """
    is_intraday = F.col("epoch_s") > floor_to("epoch_s", DAY_SECONDS)
    agg_exprs = (
        F.sum("close_price").alias("total"),
        F.count("*").alias("n"),
        F.sum(F.when(is_intraday, F.col("close_price"))).alias("intraday_total"),
        F.sum(F.when(is_intraday, 1)).alias("intraday_n"),
        *[F.max(name).alias(name) for name in max_cols],
    )
    return partial_aggregate(
        bars.withColumn("start", utc_day("epoch_s") + 1),
        [*keys, "start"],
        agg_exprs,
        tasks,
    )


def window_sums(
    daily_totals: DataFrame,
    lengths: Lengths,
    keys: Sequence[str] = PER_SYMBOL,
    max_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate `day_totals` output into `short_total`, `short_n`, `long_total` and `long_n` per non-empty window.

    The sums are additive across disjoint sets of bars, so late-arriving bars can be merged into a stored table.
    """
    extra_day = range(lengths.short, lengths.short + 1)
    aggregates = {
        f"intraday_{stat}": AgeRangeAggregate(f"intraday_{stat}", extra_day)
        for stat in ("total", "n")
    }
    aggregates |= {
        name: AgeRangeAggregate(name, range(lengths.long), F.max) for name in max_cols
    }
    return explode_intervals(
        sweep_window_sums(daily_totals, keys, lengths, tasks, **aggregates), "_end_day"
    ).select(
        *keys,
        epoch_day_to_date("_end_day").alias("result_date"),
        (F.col("short_total") + F.zeroifnull("intraday_total")).alias("short_total"),
        (F.col("short_n") + F.zeroifnull("intraday_n")).alias("short_n"),
        "long_total",
        "long_n",
        *max_cols,
    )


def bar_window_sums(
    bars: DataFrame, lengths: Lengths, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-symbol `window_sums` from bars, choosing the partition count from the row count."""
    tasks = estimate_num_partitions(bars)
    return window_sums(
        day_totals(bars, PER_SYMBOL, max_cols, tasks),
        lengths,
        PER_SYMBOL,
        max_cols,
        tasks,
    )


def make_window_sums_updater(
    lengths: Lengths,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that merges each micro-batch of bars into existing `bar_window_sums` output.

    Only windows in the affected hash buckets are re-aggregated. All others pass through without a shuffle.
    """

    def bucket_id(end_day: Column) -> Column:
        return F.pmod(
            F.hash(*PER_SYMBOL, floor_div(end_day, lengths.long)), F.lit(WINDOW_BUCKETS)
        )

    day = utc_day("epoch_s")
    buckets = F.explode(
        F.array(bucket_id(day + 1), bucket_id(day + lengths.long))
    ).alias("_patch")
    in_bucket = bucket_id(F.unix_date("result_date")) == F.col("_patch")
    sum_exprs = [F.sum(name).alias(name) for name in SUM_COLUMNS]

    def merge_bars(sums: DataFrame, bars: DataFrame) -> DataFrame:
        affected = F.broadcast(bars.select(buckets).distinct())
        partials = sums.join(affected, in_bucket, "left_semi").unionByName(
            bar_window_sums(bars, lengths)
        )
        return sums.join(affected, in_bucket, "left_anti").unionByName(
            partials.groupBy(*RESULT_ORDER).agg(*sum_exprs)
        )

    return merge_bars


def signal_from_day_totals(
    daily_totals: DataFrame,
    lengths: Lengths,
    keys: Sequence[str] = PER_SYMBOL,
    tasks: int | None = None,
) -> DataFrame:
    """Compute `calendar_signal` from bars already aggregated by `day_totals`."""
    sums = window_sums(daily_totals, lengths, keys, tasks=tasks)
    return with_signal_from_sums(sums).select(*keys, "result_date", *SIGNAL_COLUMNS)


def calendar_signal(
    bars: DataFrame,
    lengths: Lengths = DEFAULT_LENGTHS,
    keys: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Compute the signal for every non-empty daily window, including weekends and with no warm-up period.

    Bars are equally weighted. `ma_short` and `buy` are null when the short window is empty.
    """
    tasks = estimate_num_partitions(bars)
    return signal_from_day_totals(
        day_totals(bars, keys, tasks=tasks), lengths, keys, tasks
    )


def calendar_signal_by_date(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute the per-symbol `calendar_signal` of valid bars, range-partitioned so output files are in date order.

    A global sort would compute the signal twice because of its sampling pass. Instead, each date's row count is
    estimated from the number of symbols per day, and dates too large for one partition are split by symbol hash.
    """
    spark, date_weights = bars.sparkSession, Counter()
    for day, n_symbols in (
        bars.groupBy(utc_day("epoch_s"))
        .agg(F.approx_count_distinct("symbol", rsd=0.2))
        .collect()
    ):
        date_weights.update(
            dict.fromkeys(range(day + 1, day + lengths.long + 1), n_symbols + 1)
        )
    dates = sorted(date_weights)
    tasks = get_ordered_write_partitions(spark)
    bounds = (
        np.cumsum([0, *map(date_weights.get, dates)])
        * tasks
        / (date_weights.total() + 1)
    )
    ranges = pa.table(
        {
            "result_date": pa.array(dates, pa.date32()),
            "_from": bounds[:-1],
            "_to": bounds[1:],
        }
    )

    hash_fraction = F.pmod(F.hash("symbol"), F.lit(2**20)) / 2**20
    partition_id = F.floor(
        F.col("_from") + (F.col("_to") - F.col("_from")) * hash_fraction
    ).cast("int")
    signals = calendar_signal(bars, lengths)
    assigned = signals.join(
        F.broadcast(spark.createDataFrame(ranges)), "result_date"
    ).withColumn("_task", partition_id)
    return (
        assigned.repartitionById(tasks, "_task")
        .sortWithinPartitions("result_date")
        .select(*signals.columns)
    )


def first_signals(
    bars: DataFrame, count: int, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the first `count` per-symbol calendar signals, ordered by date and symbol, with their `rank`.

    Every day with a bar produces a result on the following day, so bars after the first `count` such days
    cannot affect these rows and are filtered out before windowing.
    """
    cutoff_day = (
        day_totals(bars).orderBy("start").limit(count).agg(F.max("start")).first()[0]
    )
    early_bars = bars.filter(
        F.col("epoch_s") < F.lit(cutoff_day).cast("long") * DAY_SECONDS
    )
    return top_n_per_key(calendar_signal(early_bars, lengths), (), RESULT_ORDER, count)


def label_means_by_length(
    signals: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Drop `buy` and rename the moving average columns by window length, e.g. `ma_20_days`."""
    renames = {
        "ma_short": f"ma_{lengths.short}_days",
        "ma_long": f"ma_{lengths.long}_days",
    }
    return signals.drop("buy").withColumnsRenamed(renames)


def assign_hopping_windows(
    df: DataFrame, size_s: int, slide_s: int, time: str = "epoch_s"
) -> DataFrame:
    """Explode each row into every window that covers it, adding `window_start` and `window_end` timestamps.

    Windows are `size_s` seconds long, are end-exclusive, and start at every multiple of `slide_s`.
    """
    require_positive(size_s=size_s, slide_s=slide_s)
    first_start = floor_to(F.col(time) - size_s, slide_s) + slide_s
    last_start = floor_to(time, slide_s)
    starts = F.when(
        first_start <= last_start, F.sequence(first_start, last_start, F.lit(slide_s))
    )
    return df.withColumn("_start", F.explode(starts)).select(
        *df.columns,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
    )


def assign_daily_windows(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return one row per bar and daily window, with the window bounds, `result_date` and `in_short`."""
    end_s = F.unix_seconds("window_end")
    return assign_hopping_windows(
        bars, lengths.long * DAY_SECONDS, DAY_SECONDS
    ).withColumns(
        {
            "result_date": utc_date(end_s),
            "in_short": F.col("epoch_s") > short_cutoff(end_s, lengths),
        }
    )


def daily_window_bounds(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the `result_date`, bounds and short window cutoff of every non-empty daily window."""
    days = bars.select(floor_to("epoch_s", DAY_SECONDS).alias("epoch_s")).distinct()
    cutoff = F.timestamp_seconds(short_cutoff(F.unix_seconds("window_end"), lengths))
    windows = assign_daily_windows(days, lengths)
    return windows.select(
        "result_date", "window_start", cutoff.alias("short_cutoff"), "window_end"
    ).distinct()


def hopping_mean(
    bars: DataFrame, size_s: int, slide_s: int, keys: Sequence[str] = PER_SYMBOL
) -> DataFrame:
    """Compute `n_bars` and `mean_close` per key and non-empty hopping window of any size and slide.

    Bars are pre-aggregated into panes of `gcd(size_s, slide_s)` seconds, so only panes are replicated across windows.
    """
    require_positive(size_s=size_s, slide_s=slide_s)
    panes = bars.groupBy(
        *keys, floor_to("epoch_s", math.gcd(size_s, slide_s)).alias("epoch_s")
    ).agg(F.sum("close_price").alias("total"), F.count("*").alias("n"))
    return (
        assign_hopping_windows(panes, size_s, slide_s)
        .groupBy(*keys, "window_start", "window_end")
        .agg(
            F.sum("n").alias("n_bars"),
            (F.sum("total") / F.sum("n")).alias("mean_close"),
        )
    )


def partition_by_window_runs(
    bars: DataFrame,
    days: int,
    keys: Sequence[str] = PER_SYMBOL,
    bars_per_run: int = BARS_PER_RUN,
    daily_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Replicate each bar to every run of consecutive daily windows that covers it, and repartition by key and run.

    A run has `_pace` windows, the first ending on day `_run`; `_first` is the end of the first window covering a bar.
    If `daily_aggs` is given, bars are pre-aggregated by key and day with these expressions before replication.
    """
    require_positive(days=days, bars_per_run=bars_per_run)
    tasks = estimate_num_partitions(bars)
    day_keys = [*keys, "_key", "_first"]
    keyed_bars = bars.withColumns(
        {"_key": F.xxhash64(F.lit(0), *keys), "_first": utc_day("epoch_s") + 1}
    )
    by_day = (
        keyed_bars.repartition(tasks, *day_keys) if tasks else keyed_bars
    ).groupBy(*day_keys)
    run_size = F.greatest(
        F.floor(bars_per_run / days / F.max("count")), F.lit(1)
    ).alias("_pace")
    hot_keys = materialize(
        by_day.count()
        .groupBy("_key")
        .agg(run_size)
        .filter(F.col("_pace") < MAX_WINDOWS_PER_RUN)
    )

    first_end = F.col("_first")
    run_size = F.coalesce("_pace", F.lit(MAX_WINDOWS_PER_RUN))
    joined = (by_day.agg(*daily_aggs) if daily_aggs else keyed_bars).join(
        hot_keys, "_key", "left"
    )
    runs = joined.withColumn(
        "_run",
        F.explode(
            F.sequence(
                first_end - F.pmod(first_end, run_size),
                first_end + (days - 1),
                run_size,
            )
        ),
    )
    return repartition_by_keys(
        runs.withColumn("_pace", run_size).drop("_key"), [*keys, "_run"], tasks
    )


def collect_window_lists(
    bars: DataFrame,
    days: int,
    keys: Sequence[str] = PER_SYMBOL,
    bars_per_run: int = BARS_PER_RUN,
) -> DataFrame:
    """Return one row per key and non-empty daily window, with its bars collected into a `bars` list.

    Each element is a struct of `epoch_s` followed by the other non-key columns, and the list is sorted by those
    fields. Bars are sorted once per day and the daily lists are concatenated, so no row is ever larger than a
    window. Each window must fit in one row; if only averages are needed, `calendar_signal` has no such limit.
    """
    bar_struct = F.struct(
        "epoch_s", *(name for name in bars.columns if name not in (*keys, "epoch_s"))
    )
    day_list = F.sort_array(F.collect_list(bar_struct)).alias("_day")
    first_end = F.col("_first")
    run_start = F.col("_run")
    run_size = F.col("_pace")

    # Each day generates the window ends from its first covering window up to, but excluding, that of the next day
    # with bars.
    run_window = Window.partitionBy(*keys, "_run")
    start = F.greatest(first_end + 1, run_start)
    stop = F.least("_next", first_end + days, run_start + run_size)
    ends = F.when(
        start < stop, F.array_prepend(F.sequence(start, stop - 1), first_end)
    ).otherwise(F.array(first_end))
    window_bars = F.flatten(
        F.collect_list("_day").over(
            run_window.orderBy("_end").rangeBetween(1 - days, 0)
        )
    )
    return (
        partition_by_window_runs(bars, days, keys, bars_per_run, [day_list])
        .withColumn("_next", F.lead(first_end).over(run_window.orderBy(first_end)))
        .withColumn("_end", F.explode(ends))
        .withColumn("_day", F.when(F.col("_end") == first_end, F.col("_day")))
        .withColumn("bars", window_bars)
        .filter(F.col("_end") >= run_start)
        .select(*keys, epoch_day_to_date("_end").alias("result_date"), "bars")
    )


def with_list_summary(lists_df: DataFrame) -> DataFrame:
    """Add the bar count, comma-separated `seq` values, and first and last close to `collect_window_lists` output."""
    closes = F.col("bars.close_price")
    summary_cols = {
        "n_bars": F.size("bars").cast("long"),
        "seq_list": F.array_join(F.col("bars.seq").cast("array<string>"), ","),
        "first_close": F.element_at(closes, 1),
        "last_close": F.element_at(closes, -1),
    }
    return lists_df.withColumns(summary_cols)


def collect_block_lists(
    bars: DataFrame, days: int, keys: Sequence[str] = PER_SYMBOL
) -> DataFrame:
    """Collect bars into lists per key and tumbling window of `days` days, labelled with `window_end_s`.

    Each window yields one list per input partition, so list size is bounded by the partition size.
    """
    require_positive(days=days)
    size_s = days * DAY_SECONDS
    group_cols = {
        "window_end_s": floor_to("epoch_s", size_s) + size_s,
        "_part": F.spark_partition_id(),
    }
    return (
        bars.withColumns(group_cols)
        .groupBy(*keys, *group_cols)
        .agg(F.collect_list(F.struct("epoch_s", "close_price")).alias("bars"))
        .drop("_part")
    )


def aggregate_window_lists(
    lists_df: DataFrame,
    column: str = "bars",
    lengths: Lengths = DEFAULT_LENGTHS,
    keys: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Compute counts, the latest event time and both moving averages per window from the bar lists in `column`.

    A window is identified by its keys and `window_end_s`, and may span several rows. Non-finite closes
    are counted in `n_items` but excluded from `n_finite` and the averages.
    """
    bars = F.col(column)
    short_bars = filter_bars_after(bars, short_cutoff(F.col("window_end_s"), lengths))

    def mean(closes_col: str) -> Column:
        return F.try_divide(
            F.sum(list_sum(F.col(closes_col))), F.sum(F.array_size(closes_col))
        )

    return (
        lists_df.withColumns(
            {"_closes": finite_closes(bars), "_tail_closes": finite_closes(short_bars)}
        )
        .groupBy(*keys, utc_date("window_end_s").alias("result_date"))
        .agg(
            F.sum(F.array_size(bars)).alias("n_items"),
            F.sum(F.array_size("_closes")).alias("n_finite"),
            F.max(max_event_time(bars)).alias("last_epoch_s"),
            mean("_tail_closes").alias("ma_short"),
            mean("_closes").alias("ma_long"),
        )
    )
