"""Detect bad prices with iterative sigma clipping: drop outliers and recompute statistics until none remain.

Each iteration is a distributed aggregation, so no group is ever collected. A group has converged once its minimum
and maximum closes are within the threshold, and only unconverged groups are processed in the next iteration.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.functions.times import epoch_day_to_date, floor_to, utc_day
from meancross.operators.keys import null_safe_join
from meancross.scratch import materialize
from meancross.series import require_positive

GROUP = ("symbol", "block_date")
OUTLIER_STDDEVS = 3
# Prevents floating-point error from flagging outliers in a constant-price group.
RELATIVE_TOLERANCE = 1e-9


class ClippingResult(NamedTuple):
    """One summary row per symbol and block, and the bars removed as outliers."""

    summary: DataFrame
    removed: DataFrame


def clip_outliers(bars: DataFrame, block_days: int = 50) -> ClippingResult:
    """Sigma-clip the closes of valid epoch-second bars per symbol and block of `block_days` days."""
    require_positive(block_days=block_days)
    bucketed_bars = bars.withColumn(
        "block_date", epoch_day_to_date(floor_to(utc_day("epoch_s"), block_days))
    )
    closes = bucketed_bars.select(
        *GROUP, "close_price", F.lit(None).cast("long").alias("n_bars")
    )
    converged = []
    has_outlier = _is_outlier("lowest") | _is_outlier("highest")
    while True:
        stats = materialize(_compute_close_stats(closes))
        converged.append(
            stats.filter(~has_outlier).withColumn("n_rounds", F.lit(len(converged)))
        )
        unconverged = stats.filter(has_outlier)
        if unconverged.isEmpty():
            break
        inliers = null_safe_join(closes.drop("n_bars"), unconverged, GROUP).filter(
            ~_is_outlier("close_price")
        )
        closes = materialize(inliers.select(*closes.columns))

    summary = reduce(DataFrame.unionByName, converged).withColumn(
        "n_removed", F.col("n_bars") - F.col("n_kept")
    )
    out_of_range = ~F.col("close_price").between(F.col("lowest"), F.col("highest"))
    outliers = (
        null_safe_join(bucketed_bars, summary.filter(F.col("n_removed") > 0), GROUP)
        .filter(out_of_range)
        .select(*bars.columns)
    )
    return ClippingResult(
        summary.select(*GROUP, "n_bars", "n_removed", "n_rounds", "clean_mean"),
        outliers,
    )


def _compute_close_stats(closes: DataFrame) -> DataFrame:
    return closes.groupBy(*GROUP).agg(
        F.coalesce(F.max("n_bars"), F.count("*")).alias("n_bars"),
        F.count("*").alias("n_kept"),
        F.min("close_price").alias("lowest"),
        F.max("close_price").alias("highest"),
        F.avg("close_price").alias("clean_mean"),
        F.stddev_pop("close_price").alias("deviation"),
    )


def _is_outlier(close_col: str) -> Column:
    mean = F.col("clean_mean")
    return F.abs(F.col(close_col) - mean) > OUTLIER_STDDEVS * F.col(
        "deviation"
    ) + RELATIVE_TOLERANCE * F.abs(mean)
