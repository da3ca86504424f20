"""Data quality reports for a feed, and the impact of quality issues on the signal."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, get_daily_closes
from meancross.functions.arrow import list_udf
from meancross.functions.prices import TIE_TOLERANCE, finite_or_null
from meancross.functions.times import utc_date
from meancross.operators.moving import row_signal, with_signal
from meancross.operators.segments import ROW_NO, with_window_columns, running_max
from meancross.series import BY_ARRIVAL, BY_TICK, DEFAULT_LENGTHS, Lengths

LONG_WEEKEND_DAYS = 4
VERSION_KEYS = ("symbol", "delivery")


def feed_report(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Count invalid, inverted, duplicate and late bars per symbol in a raw tick feed, and flag `ready` symbols."""
    has_tick = F.col("tick").isNotNull()
    has_close = F.col("has_close")
    flagged = bars.select(
        "seq",
        "symbol",
        "tick",
        finite_or_null("close_price").isNotNull().alias("has_close"),
        (finite_or_null("high_price") < finite_or_null("low_price")).alias("inverted"),
    )
    return (
        running_max(flagged, BY_ARRIVAL, "tick", "newest")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_tick).alias("n_no_tick"),
            F.count_if(~has_close).alias("n_bad_close"),
            F.count_if("inverted").alias("n_inverted"),
            (F.count("tick") - F.count_distinct("tick")).alias("n_repeats"),
            F.count_if(F.col("tick") < F.col("newest")).alias("n_late"),
            (F.count_if(has_tick & has_close) >= lengths.long).alias("ready"),
        )
    )


def find_date_gaps(
    bars: DataFrame, threshold_days: int = LONG_WEEKEND_DAYS
) -> DataFrame:
    """Find gaps longer than `threshold_days` between consecutive dates in each symbol's epoch-second bars."""
    return (
        bars.select("symbol", utc_date("epoch_s").alias("bar_date"))
        .distinct()
        .select(
            "symbol",
            F.lag("bar_date").over(by_date()).alias("last_date"),
            F.col("bar_date").alias("next_date"),
        )
        .withColumn("gap_days", F.datediff("next_date", "last_date"))
        .filter(F.col("gap_days") > threshold_days)
    )


def order_sensitivity(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Count the bar positions and row signals that differ between arrival order and tick order, per symbol."""
    arrival_signals = row_signal(
        bars, BY_ARRIVAL, lengths, keep_warm_up=True
    ).withColumnsRenamed({ROW_NO: "arrival_no", "buy": "arrival_buy"})
    signal_changed = F.col("buy") != F.col("arrival_buy")
    return (
        with_window_columns(
            arrival_signals,
            BY_TICK,
            partial(with_signal, lengths=lengths),
            before=lengths.long - 1,
            same_rows=bars,
        )
        .groupBy("symbol")
        .agg(
            F.count_if(F.col(ROW_NO) != F.col("arrival_no")).alias("n_moved"),
            F.count(signal_changed).alias("n_compared"),
            F.count_if(signal_changed).alias("n_changed"),
            F.count("*").alias("n_bars"),
        )
        .filter(F.col("n_bars") >= lengths.long)
        .drop("n_bars")
    )


def restatements(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Count each symbol's daily signals as of each `delivery`, and how many that delivery added or flipped.

    The computation is incremental, so its cost scales with changes rather than deliveries: each symbol's changed
    closes are replayed in order, and only signals whose long window contains a changed close are recomputed.
    """
    version_window = Window.partitionBy("symbol", "bar_date").orderBy("delivery")
    change = F.struct("delivery", F.unix_date("bar_date").alias("day"), "close_price")
    replay_udf = list_udf(
        partial(replay_changes, lengths=lengths),
        "array<struct<at int, n_new long, n_flipped long>>",
    )
    delivery_window = Window.partitionBy("symbol").orderBy("at")
    is_change_delivery = F.col("delivery") == F.col("at")
    all_deliveries = bars.agg(F.collect_set("delivery")).scalar()
    return (
        get_daily_closes(bars, VERSION_KEYS)
        .withColumn("wins", F.col("seq") == F.max("seq").over(version_window))
        .filter("wins")
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(change)).alias("changes"))
        .select(
            "symbol",
            F.inline(
                replay_udf("changes.delivery", "changes.day", "changes.close_price")
            ),
        )
        .withColumns(
            {
                "n_signals": F.sum("n_new").over(delivery_window),
                "next_at": F.lead("at").over(delivery_window),
            }
        )
        .withColumn("deliveries", all_deliveries)
        .withColumn(
            "delivery",
            F.explode(
                F.expr(
                    "filter(deliveries, d -> d >= at AND (d >= next_at) IS NOT TRUE)"
                )
            ),
        )
        .filter(F.col("n_signals") > 0)
        .withColumns(
            {
                name: F.when(is_change_delivery, F.col(name)).otherwise(0)
                for name in ("n_new", "n_flipped")
            }
        )
        .select("delivery", "symbol", "n_signals", "n_new", "n_flipped")
    )


def replay_changes(
    deliveries: np.ndarray, days: np.ndarray, closes: np.ndarray, lengths: Lengths
) -> list[tuple[int, int, int]]:
    """Return `(delivery, n_new, n_flipped)` tuples for a symbol's changed closes, which must be sorted by delivery."""
    unique_days, day_idx = np.unique(days, return_inverse=True)
    latest_closes = np.full(len(unique_days), np.nan)
    signals = np.full(len(unique_days), -1)
    delivery_ids, offsets = np.unique(deliveries, return_index=True)
    counts = []
    for delivery, changed_idx, new_closes in zip(
        delivery_ids.tolist(),
        np.split(day_idx, offsets[1:]),
        np.split(closes, offsets[1:]),
    ):
        latest_closes[changed_idx] = new_closes
        valid_idx = np.flatnonzero(~np.isnan(latest_closes))
        affected_rows = np.unique(
            np.searchsorted(valid_idx, changed_idx)[:, None] + np.arange(lengths.long)
        )
        window_ends = affected_rows[
            (affected_rows >= lengths.long - 1) & (affected_rows < len(valid_idx))
        ]
        windows = latest_closes[
            valid_idx[window_ends[:, None] - np.arange(lengths.long)]
        ]
        ma_short = windows[:, : lengths.short].mean(axis=1)
        ma_long = windows.mean(axis=1)
        buy = ma_short - ma_long > TIE_TOLERANCE * ma_short
        prev_buy = signals[valid_idx[window_ends]]
        signals[valid_idx[window_ends]] = buy
        counts.append(
            (delivery, int((prev_buy < 0).sum()), int((prev_buy == ~buy).sum()))
        )
    return counts


def load_report(bars: DataFrame) -> DataFrame:
    """Return the bar count, time range and mean close per loaded file and symbol."""
    return bars.groupBy("file_id", "symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("epoch_s").alias("min_epoch_s"),
        F.max("epoch_s").alias("max_epoch_s"),
        F.avg("close_price").alias("mean_close"),
    )
