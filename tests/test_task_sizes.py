"""Test that operators that buffer rows in memory scale their task count with input size without changing results."""

import re

import pytest

from meancross.analytics.trades import buy_periods
from meancross.functions.reducers import trimmed_mean
from meancross.operators import calendar
from meancross.operators.user_functions import calendar_apply
from tests.compare import assert_frames_equal


@pytest.fixture
def assert_tasks_grow(spark, capsys):
    """Check that with rowsPerTask=100 an operator uses one shuffle partition per 100 rows and its result is unchanged."""
    small_task_session = spark.newSession()
    small_task_session.conf.set("spark.meancross.rowsPerTask", "100")

    def generate_bars(session, row_count):
        columns = (
            "id AS seq",
            "nullif(string(id % 3), '0') AS symbol",
            "id % 600 * 3 AS tick",
        )
        df = session.range(0, row_count, 1, 4).selectExpr(
            *columns, "double(id * id % 97) AS close_price"
        )
        return df.selectExpr("*", "tick * 3600 AS epoch_s")

    def check_task_scaling(operator):
        for row_count in (1_000, 2_000):
            result = operator(generate_bars(small_task_session, row_count))
            result.explain()
            partition_counts = re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
            )
            assert set(map(int, partition_counts)) == {row_count // 100}
        assert_frames_equal(result, operator(generate_bars(spark, row_count)))

    return check_task_scaling


def test_calendar_signal_task_count_scales_with_input_size(assert_tasks_grow):
    assert_tasks_grow(calendar.calendar_signal)


def test_buy_periods_task_count_scales_with_input_size(assert_tasks_grow):
    assert_tasks_grow(buy_periods)


def test_collect_window_lists_task_count_scales_with_input_size(assert_tasks_grow):
    def summarize_windows(bars):
        return calendar.with_list_summary(
            calendar.collect_window_lists(bars.drop("tick"), 7)
        ).drop("bars")

    assert_tasks_grow(summarize_windows)


def test_calendar_apply_task_count_scales_with_input_size(assert_tasks_grow):
    assert_tasks_grow(
        lambda bars: calendar_apply(bars, 7, trimmed_mean, "trimmed_mean")
    )
