"""Tests for row-based moving averages, signals and positional operators."""

import re
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from meancross import BY_ARRIVAL, BY_TICK, WHOLE_FEED, Lengths, Series
from meancross.analytics.trades import round_trips
from meancross.operators import moving, positions
from meancross.operators.user_functions import as_reducer, sliding_reduce, strided_apply
from meancross.plans import row_windows, signals, sql_parts
from tests import brute_force
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    run_sql,
    fetch_sql_rows,
)
from tests.made_up import (
    TICK_CLOSES_SCHEMA,
    make_dataframe,
    make_tick_closes,
    generate_skewed_closes,
)

SMALL_WINDOWS = Lengths(2, 4)
ROWS = generate_skewed_closes(1_200)


def test_row_signal_matches_hand_computed_values(spark):
    bars = make_dataframe(
        spark, make_tick_closes([10, 11, 12, 11, 9, 9, 9, 9, 14]), TICK_CLOSES_SCHEMA
    )
    assert_rows_equal(
        moving.row_signal(bars, BY_ARRIVAL, SMALL_WINDOWS).select(
            "seq", *moving.SIGNAL_COLUMNS
        ),
        [
            (4, 11.5, 11, True),
            (5, 10, 10.75, False),
            (6, 9, 10.25, False),
            (7, 9, 9.5, False),
            (8, 9, 9, False),
            (9, 11.5, 10.25, True),
        ],
    )


def test_warm_up_takes_49_bars_and_constant_price_never_signals_buy(spark):
    rows = [
        row
        for count in (49, 50, 51)
        for row in make_tick_closes([62.58] * count, f"N{count}")
    ]
    result = moving.row_signal(
        make_dataframe(spark, rows, TICK_CLOSES_SCHEMA), BY_ARRIVAL
    )
    assert_rows_equal(
        result.select("symbol", "seq", "buy"),
        [("N50", 50, False), ("N51", 50, False), ("N51", 51, False)],
    )


@pytest.mark.parametrize(
    "lengths", [Lengths(1, 2), Lengths(7, 13), Lengths(10, 111)], ids=str
)
def test_keyed_and_unkeyed_signals_match_reference_implementation(spark, lengths):
    bars = make_dataframe(spark, ROWS, TICK_CLOSES_SCHEMA)
    for series, groups in (
        (BY_ARRIVAL, brute_force.group_by_symbol(ROWS)),
        (WHOLE_FEED, [ROWS]),
    ):
        assert_rows_equal(
            moving.row_signal(bars, series, lengths).drop("row_no"),
            brute_force.row_signals(groups, lengths),
        )


@pytest.mark.parametrize("short, long", [(0, 5), (-1, 5), (5, 5), (6, 5)])
def test_lengths_must_be_positive_and_ordered(short, long):
    with pytest.raises(ValueError, match="0 < short < long"):
        Lengths(short, long)


def test_outlier_does_not_affect_sliding_mean_after_leaving_window(spark):
    closes = [1e200, *(0.01 * i for i in range(1, 1_400))]
    means = moving.sliding_mean(
        make_dataframe(spark, make_tick_closes(closes), TICK_CLOSES_SCHEMA),
        BY_ARRIVAL,
        1_234,
    )
    expected = [
        (end, fmean(closes[end - 1_234 : end])) for end in range(1_234, len(closes) + 1)
    ]
    assert_rows_equal(means.select("seq", "mean_close"), expected, tolerance=1e-13)


def test_pairing_interleaved_means_after_warm_up_matches_row_signal(spark):
    bars = make_dataframe(spark, ROWS, TICK_CLOSES_SCHEMA)
    series = Series(("symbol",), ("item_no",))
    interleaved = moving.interleaved_means(
        bars, BY_ARRIVAL, {"short": SMALL_WINDOWS.short, "long": SMALL_WINDOWS.long}
    )
    pairs = positions.tumbling_pairs(
        positions.skip_rows(
            interleaved, series, SMALL_WINDOWS.long - SMALL_WINDOWS.short
        ),
        series,
    )
    assert_frames_equal(
        pairs.select("first.seq", "first.mean_close", "second.mean_close").toDF(
            "seq", "ma_short", "ma_long"
        ),
        moving.row_signal(bars, BY_ARRIVAL, SMALL_WINDOWS).select(
            "seq", "ma_short", "ma_long"
        ),
    )


@pytest.mark.parametrize(
    "count, spans",
    [(1_200, Lengths(20, 50)), (70_000, Lengths(1, 2))],
    ids=["whole", "cut"],
)
def test_exponential_signal_matches_recurrence(spark, count, spans):
    rows = generate_skewed_closes(count)
    result = moving.exponential_signal(
        make_dataframe(spark, rows, TICK_CLOSES_SCHEMA), BY_ARRIVAL, spans
    )
    assert_rows_equal(
        result.drop("row_no"),
        brute_force.exponential_signals(brute_force.group_by_symbol(rows), spans),
    )


def test_exponential_signal_with_default_spans_is_continuous_across_segments(
    spark, capsys
):
    rows = generate_skewed_closes(420_000)
    result = moving.exponential_signal(
        make_dataframe(spark, rows, TICK_CLOSES_SCHEMA), WHOLE_FEED
    )
    result.explain()
    assert "_segment" in capsys.readouterr().out
    assert_rows_equal(
        result.drop("row_no"), brute_force.exponential_signals([rows], Lengths())
    )


def test_outlier_affects_exponential_mean_for_thousands_of_bars(spark):
    rows = make_tick_closes([1e250, *[1.0] * 16_000])
    result = moving.exponential_signal(
        make_dataframe(spark, rows, TICK_CLOSES_SCHEMA), BY_ARRIVAL
    )
    assert_rows_equal(
        result.drop("row_no"), brute_force.exponential_signals([rows], Lengths())
    )


def test_exponential_query_matches_recurrence(spark, data_dir):
    rows = fetch_sql_rows(f"{row_windows.PROJECT_CLOSE_SQL} ORDER BY seq", data_dir)
    expected = brute_force.exponential_signals(
        brute_force.group_by_symbol(rows), Lengths()
    )
    assert_rows_equal(
        row_windows.exponential_mean_signal(spark, data_dir),
        [row[:3] + row[4:] for row in expected],
    )


def test_formatted_log_lines_match_signals(spark, data_dir):
    lines_by_seq = {
        row.seq: row for row in signals.format_results(spark, data_dir).collect()
    }
    expected = run_sql(
        f"FROM {sql_parts.row_signals(sql_parts.DAILY_BARS)}", data_dir
    ).to_pylist()
    assert len(lines_by_seq) == len(expected)
    for row in expected:
        symbol = "null" if row["symbol"] is None else row["symbol"]
        _, signal_line, means_line = lines_by_seq[row["seq"]]
        assert (
            signal_line
            == f"Date: {row['epoch_s']}, Name: {symbol}, Buy: {str(row['buy']).lower()}"
        )
        parsed_values = re.fullmatch(
            r"date: (\d+) short_average: (\S+) long average: (\S+)", means_line
        ).groups()
        assert list(map(float, parsed_values)) == pytest.approx(
            [row["epoch_s"], row["ma_short"], row["ma_long"]], rel=1e-9
        )


def test_volume_weighted_signal_matches_unweighted_for_equal_volumes(spark):
    bars = make_dataframe(spark, ROWS, TICK_CLOSES_SCHEMA).withColumn(
        "volume", F.lit(2**62)
    )
    assert_frames_equal(
        moving.volume_weighted_signal(bars, BY_TICK, SMALL_WINDOWS),
        moving.row_signal(bars, BY_TICK, SMALL_WINDOWS),
    )


def test_rolling_bands_equal_mean_for_constant_price(spark):
    bands = moving.rolling_bands(
        make_dataframe(spark, make_tick_closes([62.58] * 20), TICK_CLOSES_SCHEMA),
        BY_ARRIVAL,
    ).first()
    assert bands.lower_band == bands.mean_close == bands.upper_band


def test_round_trips_match_hand_computed_values(spark):
    closes_by_symbol = {
        "closed": [1, 2, 3, 2],
        "open": [3, 1, 2, 3, 4],
        "just opened": [3, 2, 4],
        "never": [3, 2, 2],
    }
    rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_tick_closes(closes, symbol)
    ]
    assert_rows_equal(
        round_trips(
            make_dataframe(spark, rows, TICK_CLOSES_SCHEMA), lengths=Lengths(1, 2)
        ),
        [
            (2, "closed", 2, 2, 4, 2, 1),
            (3, "open", 3, 2, None, None, None),
            (3, "just opened", 1, 4, None, None, None),
        ],
    )


@pytest.mark.parametrize("count", [0, 5, 1_100, 5_000])
def test_skip_rows_with_and_without_keys(spark, count):
    rows = generate_skewed_closes(2_600)
    bars = make_dataframe(spark, rows, TICK_CLOSES_SCHEMA)
    assert_rows_equal(positions.skip_rows(bars, WHOLE_FEED, count), rows[count:])
    expected = [
        row for group in brute_force.group_by_symbol(rows) for row in group[count:]
    ]
    assert_rows_equal(positions.skip_rows(bars, BY_ARRIVAL, count), expected)


def test_zip_joins_on_row_number_and_drops_unmatched_rows(spark):
    left = positions.number_rows(
        make_dataframe(
            spark, [(1, None), (5, None), (9, "A")], "seq long, symbol string"
        ),
        BY_ARRIVAL,
    )
    right = positions.number_rows(
        make_dataframe(spark, [(70, None), (80, "B")], "seq long, symbol string"),
        BY_ARRIVAL,
    )
    zipped = positions.zip_by_row_number(left, right, ["symbol"])
    assert_rows_equal(
        zipped.select(
            "symbol", "row_no", "left.seq", F.col("right.seq").alias("other")
        ),
        [(None, 1, 1, 70)],
    )


def test_reducer_receives_window_values_oldest_first(spark):
    reducers = {"oldest": lambda windows: windows[:, 0], "middle": as_reducer(median)}
    result = sliding_reduce(
        make_dataframe(spark, ROWS, TICK_CLOSES_SCHEMA), BY_ARRIVAL, 3, reducers
    )
    expected = [
        (
            rows[end][0],
            rows[end - 2][3],
            median(row[3] for row in rows[end - 2 : end + 1]),
        )
        for rows in brute_force.group_by_symbol(ROWS)
        for end in range(2, len(rows))
    ]
    assert_rows_equal(result.select("seq", "oldest", "middle"), expected)


@pytest.mark.parametrize("size, stride", [(5, 2), (2, 2), (2, 5)])
def test_table_function_receives_complete_windows_and_emits_any_number_of_rows(
    spark, size, stride
):
    def select_bars_above_first_close(window):
        closes = window["close_price"]
        return [
            (seq,) for seq, close in zip(window["seq"], closes) if close > closes[0]
        ]

    result = strided_apply(
        make_dataframe(spark, ROWS, TICK_CLOSES_SCHEMA),
        BY_ARRIVAL,
        size,
        stride,
        select_bars_above_first_close,
        "seq long",
    )
    expected = [
        (row[1], window_no, row[0])
        for rows in brute_force.group_by_symbol(ROWS)
        for window_no, start in enumerate(range(0, len(rows) - size + 1, stride), 1)
        for row in rows[start : start + size]
        if row[3] > rows[start][3]
    ]
    assert_rows_equal(result, expected)
