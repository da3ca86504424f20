"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from meancross.analytics import estimates
from meancross.plans import backtests, feed_quality, market
from meancross.plans import sql_parts as sql
from tests.compare import fetch_sql_rows
from tests.made_up import DAY


def assert_rank_within_tolerance(
    estimate: float,
    sorted_values: list[float],
    probability: float,
    relative_error: float,
) -> None:
    """Assert that `estimate` is in `sorted_values` with a rank within `relative_error * n + 1` of `probability * n`."""
    min_rank = bisect_left(sorted_values, estimate - 1e-9 * abs(estimate)) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9 * abs(estimate))
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def assert_quantile_rows(
    result, values_by_key: dict, probabilities: tuple[float, ...]
) -> None:
    rows = result.collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for key, _, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(probabilities, quantiles, strict=True):
            assert_rank_within_tolerance(
                estimate, values_by_key[key], probability, 0.01
            )


def test_ratio_quantiles(spark, data_dir):
    ratios_sql = f"SELECT symbol, list_sort(list(ma_short / ma_long)) FROM {sql.row_signals(sql.POSITIVE_TICKS)} GROUP BY 1"
    result = backtests.approx_ratio_quantiles(spark, data_dir)
    assert_quantile_rows(
        result, dict(fetch_sql_rows(ratios_sql, data_dir)), (0.05, 0.5, 0.95)
    )


def test_traded_value_quantiles(spark, data_dir):
    values_sql = f"""
        SELECT result_date, list_sort(list(close_price * volume)) FROM {sql.assign_daily_windows(sql.DAILY_BARS)}
        WHERE close_price > 0 AND volume > 0 GROUP BY 1"""
    result = market.approx_window_quantiles(spark, data_dir)
    assert_quantile_rows(
        result, dict(fetch_sql_rows(values_sql, data_dir)), (0.1, 0.5, 0.9)
    )


def test_lateness_quantiles(spark, data_dir):
    lateness_sql = "SELECT max(tick) OVER (ORDER BY seq) - tick AS behind FROM tick_bars QUALIFY behind > 0 ORDER BY 1"
    exact = [row[0] for row in fetch_sql_rows(lateness_sql, data_dir)]
    rows = feed_quality.approx_lateness_quantiles(spark, data_dir).collect()
    assert [row[:3] for row in rows] == [
        (pct, len(exact), exact[-1]) for pct in (50, 90, 99)
    ]
    for row in rows:
        assert_rank_within_tolerance(row.lateness, exact, row.pct / 100, 0.001)


def test_active_symbols(spark, data_dir):
    counts_sql = f"""
        SELECT result_date, count(*), count(DISTINCT symbol), count(DISTINCT symbol) FILTER (in_short)
        FROM {sql.assign_daily_windows(sql.DAILY_BARS)} WHERE symbol IS NOT NULL GROUP BY 1 ORDER BY 1"""
    rows = sorted(market.approx_active_symbols(spark, data_dir).collect())
    for row, exact in zip(rows, fetch_sql_rows(counts_sql, data_dir), strict=True):
        assert row[:2] == exact[:2]
        for estimate, count in zip(row[2:], exact[2:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    bars_per_day = 100_000
    bars = spark.range(3 * bars_per_day).select(
        F.hex("id").alias("symbol"),
        (F.floor(F.col("id") / bars_per_day) * DAY).alias("epoch_s"),
        (F.col("id") + 1.0).alias("close_price"),
        F.lit(1).alias("volume"),
    )
    for row in estimates.active_symbols(bars).collect():
        assert abs(row.long_symbols - row.n_bars) <= 0.05 * row.n_bars
    for row in (
        estimates.traded_value_quantiles(bars)
        .filter(F.col("n_bars") == 3 * bars_per_day)
        .collect()
    ):
        for probability, estimate in zip((0.1, 0.5, 0.9), row[2:]):
            assert abs(estimate - probability * row.n_bars) <= 0.01 * row.n_bars
