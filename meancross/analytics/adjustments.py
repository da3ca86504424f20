"""Back-adjust historical closes for corporate actions, so splits and dividends do not appear as price drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meancross.functions.prices import is_finite
from meancross.functions.times import is_epoch_seconds, midnight_epoch
from meancross.operators.keys import latest_per_key, repartition_by_keys
from meancross.series import PER_SYMBOL


def adjusted_closes(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return daily closes with `adj_close`: the close times the adjustment factors of the symbol's later actions.

    Actions are deduplicated by symbol and `effective_date`, keeping the highest `action_id`. An action applies only if
    the symbol has a close before that date and one on or after it. Its factor is (1 - dividend / P) / split_ratio,
    where P is the last close before the date. A ratio that is not finite and positive defaults to 1, and a dividend
    that is not strictly between 0 and P defaults to 0.

    Actions and closes are unioned into a single timeline with at most two rows per symbol and day.
    """
    valid_actions = actions.filter(
        F.isnotnull("symbol") & is_epoch_seconds(midnight_epoch("effective_date"))
    )
    latest_actions = latest_per_key(
        valid_actions, ("symbol", "effective_date"), "action_id"
    )
    timeline = closes.select("symbol", "bar_date", "close_price").unionByName(
        latest_actions.select(
            "symbol",
            F.col("effective_date").alias("bar_date"),
            "split_ratio",
            "dividend",
        ),
        allowMissingColumns=True,
    )

    is_close = F.isnotnull("close_price")
    ratio = F.col("split_ratio")
    dividend = F.col("dividend")
    asc_window = Window.partitionBy("symbol").orderBy("bar_date", is_close)
    desc_window = Window.partitionBy("symbol").orderBy(
        F.desc("bar_date"), is_close.desc()
    )
    prev_close = F.col("close_before")
    valid_dividend = F.when(
        (dividend > 0) & (dividend < prev_close), dividend
    ).otherwise(0.0)
    factor = (1 - valid_dividend / prev_close) / F.when(
        is_finite(ratio) & (ratio > 0), ratio
    ).otherwise(1.0)
    is_applicable = (
        ~is_close
        & prev_close.isNotNull()
        & (F.count("close_price").over(desc_window) > 0)
    )
    return (
        repartition_by_keys(timeline, PER_SYMBOL)
        .withColumn(
            "close_before", F.last("close_price", ignorenulls=True).over(asc_window)
        )
        .withColumn("factor", F.when(is_applicable, factor).otherwise(1.0))
        .withColumn(
            "adj_close", F.col("close_price") * F.product("factor").over(desc_window)
        )
        .filter(is_close)
        .select("symbol", "bar_date", "close_price", "adj_close")
    )
