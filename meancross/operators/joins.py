"""Temporal joins with no equality key, written so that Spark never falls back to a nested loop join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.functions.times import floor_div
from meancross.operators.keys import repartition_by_keys
from meancross.operators.segments import running_max
from meancross.operators.sweep import INTERVAL_COLUMNS
from meancross.series import Series, require_positive

ROWS_PER_SALT = 1_000
SAMPLES_PER_SALT = 10
# Limits the broadcast size. Any remaining bins, which are the least skewed, are joined without salting.
MAX_SALTED_BINS = 100_000
SALTED_JOIN_KEYS = ["_bin", "_left_part", "_right_part"]


def overlap_join(
    left: DataFrame, right: DataFrame, bin_ticks: int = 8, split_crowded: bool = True
) -> DataFrame:
    """Join rows whose intervals overlap; each output row is valid over the intersection.

    Adjacent intervals do not match. The inputs must share no column names other than the interval columns.
    Each row is replicated to the time bins it covers, and a pair is emitted only in the bin where its
    intersection starts. `bin_ticks` only affects performance and works best near the typical interval length.

    A skewed bin can produce far more pairs than its input size suggests, so both sides are sampled first and
    skewed bins are salted. Disable `split_crowded` if one side's intervals never overlap each other: the cost
    is then proportional to input size, and adaptive query execution handles the skew without the extra scan.
    """
    require_positive(bin_ticks=bin_ticks)
    payload_cols = [
        name for name in left.columns + right.columns if name not in INTERVAL_COLUMNS
    ]
    left, right = _explode_to_bins(left, "_left", bin_ticks), _explode_to_bins(
        right, "_right", bin_ticks
    )
    skewed_bins = _find_skewed_bins(left, right) if split_crowded else None
    if skewed_bins is None:
        candidates = left.join(right, "_bin")
    else:
        left_salted = _salt_skewed_bins(
            left, skewed_bins, own="_left_part", other="_right_part"
        )
        right_salted = _salt_skewed_bins(
            right, skewed_bins, own="_right_part", other="_left_part"
        )
        candidates = repartition_by_keys(left_salted, SALTED_JOIN_KEYS).join(
            repartition_by_keys(right_salted, SALTED_JOIN_KEYS), SALTED_JOIN_KEYS
        )

    start = F.greatest("_left_from", "_right_from")
    end = F.least("_left_to", "_right_to")
    pairs = candidates.filter(
        (start < end) & (floor_div(start, bin_ticks) == F.col("_bin"))
    )
    return pairs.select(*payload_cols, start.alias("valid_from"), end.alias("valid_to"))


def _explode_to_bins(df: DataFrame, prefix: str, bin_ticks: int) -> DataFrame:
    bins = F.sequence(
        floor_div("valid_from", bin_ticks), floor_div(F.col("valid_to") - 1, bin_ticks)
    )
    return (
        df.filter(F.col("valid_from") < F.col("valid_to"))
        .withColumn("_bin", F.explode(bins))
        .withColumnsRenamed(
            {"valid_from": f"{prefix}_from", "valid_to": f"{prefix}_to"}
        )
    )


def _find_skewed_bins(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the most skewed bins with the number of salts each side needs, or None if no bin is skewed."""

    def estimate_num_salts(side_filter: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(side_filter) / SAMPLES_PER_SALT), F.lit(1))

    is_left = F.col("is_left")
    n_salt_pairs = F.col("_left_part") * F.col("_right_part")
    skewed_bins = (
        left.select("_bin", F.lit(True).alias("is_left"))
        .unionByName(right.select("_bin", F.lit(False).alias("is_left")))
        .sample(fraction=SAMPLES_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy("_bin")
        .agg(
            estimate_num_salts(is_left).alias("_left_part"),
            estimate_num_salts(~is_left).alias("_right_part"),
        )
        .filter(n_salt_pairs > 1)
        .orderBy(n_salt_pairs.desc())
        .limit(MAX_SALTED_BINS)
        .toArrow()
    )
    return (
        F.broadcast(left.sparkSession.createDataFrame(skewed_bins))
        if skewed_bins.num_rows
        else None
    )


def _salt_skewed_bins(
    df: DataFrame, skewed_bins: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a hash-based salt in `own`, and replicate it for each of the opposite side's salts in `other`."""
    return (
        df.join(skewed_bins, "_bin", "left")
        .fillna(1, [own, other])
        .withColumn(own, F.pmod(F.xxhash64(*df.columns), own))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    )


def as_of_join(
    df: DataFrame,
    row_order: Sequence[str],
    updates: DataFrame,
    update_order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest update at or before its time, with no lookback limit.

    `row_order` and `update_order` each name a time column and an ID column that is unique on that side. Rows
    with a null time or no preceding update get nulls. Both sides are unioned into one timeline and the latest
    update is forward-filled, so even a single skewed timestamp is distributed across tasks.
    """
    (row_time, row_id), (update_time, update_id) = row_order, update_order
    update_fields = [
        *update_order,
        *(name for name in updates.columns if name not in update_order),
    ]
    timeline = (
        updates.filter(F.col(update_time).isNotNull())
        .select(
            F.col(update_time).alias(row_time),
            F.col(update_id).alias(row_id),
            F.lit(False).alias("_is_row"),
            F.struct(*update_fields).alias("_update"),
        )
        .unionByName(df.withColumn("_is_row", F.lit(True)), allowMissingColumns=True)
    )
    forward_filled = running_max(
        timeline, Series((), (row_time, "_is_row", row_id)), "_update", "_newest"
    )
    return forward_filled.filter("_is_row").select(
        *df.columns, *(f"_newest.{name}" for name in updates.columns)
    )
