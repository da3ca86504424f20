"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from meancross import BY_ARRIVAL, WHOLE_FEED
from meancross.operators.bars import filter_valid_ticks
from meancross.operators.moving import row_signal
from meancross.operators.positions import last_rows
from meancross.plans import market
from meancross.sources.tables import read_table


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("series", [BY_ARRIVAL, WHOLE_FEED], ids=str)
def test_row_signal_sorts_once_prunes_columns_and_pushes_down_filters(
    spark, odd_dir, capsys, series
):
    signals = row_signal(
        filter_valid_ticks(read_table(spark, odd_dir, "tick_bars")), series
    ).select("seq", "buy")
    plan = get_query_plan(signals, capsys, "formatted")
    assert "_segment" in plan
    assert len(re.findall(r"\) Sort\n", plan)) == 1
    read_schema, pushed_filters = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("ReadSchema", "PushedFilters")
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "seq",
        "tick",
        "close_price",
        *series.keys,
    }
    assert (
        "IsNotNull(tick)" in pushed_filters
        and "LessThanOrEqual(close_price" in pushed_filters
    )


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    bars = read_table(spark, odd_dir, "tick_bars")
    for top_n_df in (
        market.top_trend_symbols(spark, odd_dir),
        last_rows(bars, BY_ARRIVAL, 30),
    ):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_query_plan(top_n_df, capsys)
        )
