"""Cross-symbol analytics: market breadth, strongest trends, co-moving symbols and relative strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, crossed
from meancross.functions.prices import TIE_TOLERANCE
from meancross.operators.components import with_component
from meancross.operators.joins import as_of_join
from meancross.operators.moving import row_signal
from meancross.operators.positions import RANK, top_n_per_key
from meancross.operators.segments import ROW_NO
from meancross.scratch import materialize
from meancross.series import DEFAULT_LENGTHS, Lengths, Series, require_positive

RANKING_DECIMALS = 9


def breadth(signals: DataFrame) -> DataFrame:
    """Compute daily market breadth: the number of symbols with a signal, a buy signal and a crossover."""
    is_buy = F.col("buy")
    is_crossover = F.col("crossed")
    return (
        signals.withColumn("crossed", crossed())
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count_if(is_buy).alias("n_buy"),
            (F.count_if(is_buy) / F.count("*")).alias("buy_share"),
            F.count_if(is_crossover & is_buy).alias("n_cross_up"),
            F.count_if(is_crossover & ~is_buy).alias("n_cross_down"),
        )
    )


def strongest_trends(signals: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` uptrending symbols by `ma_short / ma_long`, with their rank in `place`.

    Ratios are rounded before ranking, and ties are broken by symbol.
    """
    ratio = F.col("ma_ratio")
    uptrends = signals.withColumn(
        "ma_ratio", F.col("ma_short") / F.col("ma_long")
    ).filter(ratio > 1 + TIE_TOLERANCE)
    ranked = top_n_per_key(
        uptrends,
        ["bar_date"],
        [F.round(ratio, RANKING_DECIMALS).desc(), "symbol"],
        count,
    )
    return ranked.select("bar_date", F.col(RANK).alias("place"), "symbol", "ma_ratio")


def comoving_groups(signals: DataFrame, shared_crossings: int = 4) -> DataFrame:
    """Group symbols that share `shared_crossings` consecutive crossovers, directly or transitively.

    Each symbol gets an edge to the minimum symbol with the same pattern, which yields the same connected
    components as linking all pairs. Each group is identified by its minimum symbol.
    """
    require_positive(shared_crossings=shared_crossings)
    is_first = F.row_number().over(by_date()) == 1
    flagged = signals.select(
        "symbol",
        "bar_date",
        "buy",
        crossed().alias("crossed"),
        is_first.alias("is_first"),
    )
    events = materialize(flagged.filter(F.col("crossed") | F.col("is_first")))

    # Crossovers alternate in direction, so the dates and the last direction uniquely identify a pattern.
    dates = [
        F.lag("bar_date", offset).over(by_date()).alias(f"date{offset}")
        for offset in range(shared_crossings)
    ]
    patterns = (
        events.filter("crossed")
        .select(F.col("symbol").alias("a"), F.struct("buy", *dates).alias("pattern"))
        .filter(F.col(f"pattern.date{shared_crossings - 1}").isNotNull())
    )
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    edges = patterns.join(materialize(shared_patterns), "pattern")
    members = with_component(
        events.filter("is_first").select("symbol"), "symbol", edges
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return members.join(materialize(groups), "component").drop("component")


def ratio_signals(
    bars: DataFrame, watchlist: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute the row signal on the price ratio of each pair of watchlist symbols, at ticks where both have a close.

    Closes must be positive. Bars are first deduplicated to one close per symbol and tick, so the rows per tick on
    each side of the self-join are bounded by the watchlist size, regardless of how many bars share that tick.
    """
    watchlist_bars = bars.join(watchlist, "symbol", "left_semi")
    closes = watchlist_bars.groupBy("symbol", "tick").agg(
        F.max_by("close_price", "seq").alias("close")
    )
    ratios = materialize(
        closes.toDF("symbol_a", "tick", "close_a")
        .join(closes.toDF("symbol_b", "tick", "close_b"), "tick")
        .filter(F.col("symbol_a") < F.col("symbol_b"))
        .select(
            "symbol_a",
            "symbol_b",
            "tick",
            (F.col("close_a") / F.col("close_b")).alias("price_ratio"),
        )
    )
    pair_series = Series(("symbol_a", "symbol_b"), ("tick",))
    return row_signal(
        ratios, pair_series, lengths, "price_ratio", keep_warm_up=True
    ).drop(ROW_NO)


def with_firm_signal(
    bars: DataFrame, firm_bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Add `firm_seq`, `firm_tick` and `firm_buy` from the single firm's latest row signal as of each bar's tick."""
    signals = row_signal(firm_bars, Series((), ("tick", "seq")), lengths).select(
        "seq", "tick", "buy"
    )
    firm_signals = materialize(signals.toDF("firm_seq", "firm_tick", "firm_buy"))
    return as_of_join(bars, ("tick", "seq"), firm_signals, ("firm_tick", "firm_seq"))
