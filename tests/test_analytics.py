"""Tests for analytics operator cases that the sample tables do not cover."""

import random

import pytest

from meancross.analytics.trades import net_of_costs
from meancross.plans.feed_quality import signal_restatement
from tests import by_loop, made_up
from tests.compare import assert_rows_equal
from tests.made_up import DAY, make_dataframe

INTERVALS_SCHEMA = "desk string, valid_from long, valid_to long, price double"


def test_restatements_match_reference_across_200_deliveries_with_symbol_skew(
    spark, tmp_path
):
    rng = random.Random(1)
    symbols = ["HOT", "HOT", "A", "B", "C", "D"]
    arrivals = [
        (day, day - rng.choice([0, 0, 0, 30]), symbol)
        for day in range(30, 230)
        for symbol in symbols
    ]
    rows = [
        (seq, delivery, day * DAY, 1, 1, 1, rng.uniform(9, 11), 1, symbol)
        for seq, (delivery, day, symbol) in enumerate(arrivals)
    ]
    data_dir = made_up.write_tables({"daily_bars": rows}, tmp_path)
    expected = list(by_loop.signal_restatement(by_loop.Tables(data_dir)))
    assert sum(row[-1] for row in expected) > 100
    assert_rows_equal(signal_restatement(spark, data_dir), expected)


def test_net_of_costs_applies_given_costs_and_excludes_open_trades(spark):
    trades = make_dataframe(
        spark,
        [("A", 1.5), ("A", 6.0), ("A", None), ("B", None)],
        "symbol string, growth double",
    )
    assert_rows_equal(
        net_of_costs(trades, fee=0, spread=0), [("A", 2, 2, 2, 3.0, 3.0, True)]
    )
    assert_rows_equal(
        net_of_costs(trades, fee=1 / 3, spread=2 / 3),
        [("A", 2, 2, 1, 3.0, 0.75, False)],
    )
    with pytest.raises(ValueError, match="fee"):
        net_of_costs(trades, fee=-0.1)
