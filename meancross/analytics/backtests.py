"""Backtests of the daily moving-average signal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, crossed, lead_close, with_row_number
from meancross.functions.prices import exceeds
from meancross.operators.moving import (
    candidate_buy_flag,
    candidate_mean_lengths,
    with_means,
)
from meancross.operators.segments import ROW_NO
from meancross.series import Lengths

HORIZONS = (1, 5, 20)
WALK_FORWARD_CANDIDATES = tuple(
    Lengths(short, long) for long in (30, 40, 50) for short in (5, 10, 20)
)


def equity_summary(signals: DataFrame) -> DataFrame:
    """Summarize strategy growth (holding only after a buy), buy-and-hold growth and maximum drawdown per symbol.

    `worst_ratio` is the minimum ratio of equity to its running peak.
    """
    running_window = by_date().rowsBetween(Window.unboundedPreceding, 0)
    price_ratio = F.col("close_price") / F.lag("close_price").over(by_date())
    return (
        signals.withColumns(
            {"held": F.lag("buy", 1, False).over(by_date()), "change": price_ratio}
        )
        .withColumn(
            "equity",
            F.product(F.when(F.col("held"), F.col("change")).otherwise(1.0)).over(
                running_window
            ),
        )
        .withColumn("of_peak", F.col("equity") / F.max("equity").over(running_window))
        .groupBy("symbol")
        .agg(
            F.count("change").alias("n_steps"),
            F.count_if("held").alias("n_held"),
            F.max_by("equity", "bar_date").alias("final_equity"),
            (
                F.max_by("close_price", "bar_date")
                / F.min_by("close_price", "bar_date")
            ).alias("hold_growth"),
            F.min("of_peak").alias("worst_ratio"),
        )
    )


def portfolio(closes: DataFrame) -> DataFrame:
    """Compute daily results for an equal-weight portfolio of the symbols whose previous close signaled buy.

    `closes` contains all daily closes and their `buy` flag, which is null during warm-up. A position ends at its
    symbol's last close and has zero return on days with no close. Position changes are aggregated by date first,
    so the unpartitioned window processes one row per day, fewer than 48,000 in total.
    """
    was_held = F.lag("buy").over(by_date()).eqNullSafe(True)
    stays_held = F.col("buy").eqNullSafe(True) & lead_close().isNotNull()
    daily_return = F.when(
        was_held, F.col("close_price") / F.lag("close_price").over(by_date()) - 1
    )
    daily_totals = (
        closes.select(
            "bar_date",
            was_held.alias("was_held"),
            stays_held.alias("stays_held"),
            daily_return.alias("gain"),
        )
        .groupBy("bar_date")
        .agg(
            (F.count_if("stays_held") - F.count_if("was_held")).alias("change"),
            F.count_if(F.col("stays_held") & ~F.col("was_held")).alias("bought"),
            F.sum("gain").alias("gain"),
        )
    )
    running_window = Window.orderBy("bar_date")
    n_held = F.sum("change").over(running_window) - F.col("change")
    return (
        daily_totals.withColumns(
            {"n_held": n_held, "n_entered": F.lag("bought", 1, 0).over(running_window)}
        )
        .withColumn("day_growth", 1 + F.zeroifnull(F.try_divide("gain", "n_held")))
        .withColumn("equity", F.product("day_growth").over(running_window))
        .withColumn(
            "peak_ratio", F.col("equity") / F.max("equity").over(running_window)
        )
        .drop("change", "bought", "gain")
    )


def forward_returns(
    signals: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count price increases and compute geometric mean growth per horizon and signal type, across all symbols."""
    lead_cols = {
        f"_later{index}": lead_close(horizon) for index, horizon in enumerate(horizons)
    }
    samples = [
        F.struct(F.lit(horizon).alias("horizon"), F.col(name).alias("later"))
        for horizon, name in zip(horizons, lead_cols)
    ]
    return (
        signals.withColumns({"crossed": crossed(), **lead_cols})
        .select("buy", "crossed", "close_price", F.inline(F.array(*samples)))
        .filter(F.col("later").isNotNull())
        .groupBy("horizon", "buy", "crossed")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("later") > F.col("close_price")).alias("n_up"),
            F.exp(F.avg(F.log("later") - F.log("close_price"))).alias("mean_growth"),
        )
    )


def walk_forward(
    closes: DataFrame, candidates: Sequence[Lengths] = WALK_FORWARD_CANDIDATES
) -> DataFrame:
    """Evaluate each symbol and quarter using the window lengths that performed best in the previous quarter.

    Ties are broken by the shortest long window, then by the shortest short window.
    """
    quarter_window = Window.partitionBy("symbol", "short_len", "long_len").orderBy(
        "quarter_date"
    )
    is_consecutive = F.add_months(
        F.lag("quarter_date").over(quarter_window), 3
    ) == F.col("quarter_date")
    best_train_growth = F.max("train_growth").over(
        Window.partitionBy("symbol", "quarter_date")
    )
    best_candidate = F.min(
        F.struct(
            "long_len",
            "short_len",
            "train_growth",
            F.col("growth").alias("test_growth"),
        )
    )
    return (
        _quarterly_growth(closes, candidates)
        .withColumn(
            "train_growth", F.when(is_consecutive, F.lag("growth").over(quarter_window))
        )
        .withColumn("best", best_train_growth)
        .filter(~exceeds("best", "train_growth"))
        .groupBy("symbol", "quarter_date")
        .agg(best_candidate.alias("choice"))
        .select("symbol", "quarter_date", "choice.*")
        .select(
            "symbol",
            "quarter_date",
            "short_len",
            "long_len",
            "train_growth",
            "test_growth",
        )
    )


def _quarterly_growth(closes: DataFrame, candidates: Sequence[Lengths]) -> DataFrame:
    """Compound the close-to-close growth following each buy signal, per symbol, quarter and candidate."""
    mean_lengths = candidate_mean_lengths(candidates)

    def aggregate_growth(lengths: Lengths) -> Column:
        growth = F.product(
            F.when(candidate_buy_flag(lengths), F.col("change")).otherwise(1.0)
        )
        return F.struct(
            F.lit(lengths.short).alias("short_len"),
            F.lit(lengths.long).alias("long_len"),
            growth.alias("growth"),
        )

    return (
        with_means(with_row_number(closes), by_date(), mean_lengths)
        .withColumn("change", lead_close() / F.col("close_price"))
        .withColumn(
            "quarter_date", F.trunc(F.lead("bar_date").over(by_date()), "quarter")
        )
        .filter(
            (F.col(ROW_NO) >= max(mean_lengths.values())) & F.col("change").isNotNull()
        )
        .groupBy("symbol", "quarter_date")
        .agg(F.array(*map(aggregate_growth, candidates)).alias("outcomes"))
        .select("symbol", "quarter_date", F.inline("outcomes"))
    )
