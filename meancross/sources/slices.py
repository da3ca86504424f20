"""Split a stored table into successive batches for incremental processing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.scratch import materialize
from meancross.series import require_positive

DEFAULT_BATCHES = 3
# Slices only need to be roughly equal: each boundary is accurate to 1 / QUANTILE_ACCURACY of a slice.
QUANTILE_ACCURACY = 100


def slice_by_range(
    df: DataFrame, order: str = "seq", batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a table into `batches` roughly equal slices by ascending ranges of `order`, which must be non-null."""
    require_positive(batches=batches)
    quantiles = [i / batches for i in range(batches)]
    lower_bounds = (
        df.agg(
            F.percentile_approx(order, quantiles, QUANTILE_ACCURACY * batches)
        ).first()[0]
        or [0] * batches
    )
    bound_checks = [
        F.lit(True),
        *(F.col(order) >= bound for bound in lower_bounds[1:]),
        F.lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(bound_checks)
    ]


def deliveries(df: DataFrame) -> list[int]:
    """Return the distinct `delivery` values in ascending order: one per load, regardless of its row count."""
    return sorted(row.delivery for row in df.select("delivery").distinct().collect())


def slice_by_delivery(df: DataFrame) -> dict[int, DataFrame]:
    """Split a table by ascending `delivery`, materializing it in partitions once to avoid a full scan per slice."""
    partitioned_df = materialize(df, partition_by=["delivery"])
    return {
        delivery: partitioned_df.filter(F.col("delivery") == delivery)
        for delivery in deliveries(partitioned_df)
    }
