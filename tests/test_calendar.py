"""Tests for calendar-time windows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from meancross import Lengths
from meancross.operators import calendar
from meancross.operators.user_functions import calendar_apply
from meancross.plans import calendar_windows
from tests.compare import assert_rows_equal, assert_frames_equal
from tests.made_up import DAY, EPOCH_CLOSES_SCHEMA, make_dataframe

RNG = random.Random(3)
IRREGULAR_CLOSES = [
    (
        seq,
        RNG.choice(["A", None]),
        RNG.randrange(-40, 200) * DAY + RNG.choice([0, 0, 1, DAY - 1]),
        RNG.random(),
    )
    for seq in range(150)
]


def day(epoch_day: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(epoch_day)


def test_window_end_and_short_window_cutoff_are_exclusive(spark):
    times = {
        "before": 50 * DAY - 1,
        "start": 50 * DAY,
        "cutoff": 79 * DAY,
        "tail": 79 * DAY + 1,
        "end": 100 * DAY,
    }
    bars = make_dataframe(
        spark,
        [(0, symbol, time, 1.0) for symbol, time in times.items()],
        EPOCH_CLOSES_SCHEMA,
    )
    assert_rows_equal(
        calendar.calendar_signal(bars)
        .filter(F.col("result_date") == day(100))
        .drop("result_date"),
        [("start", None, 1, None), ("cutoff", None, 1, None), ("tail", 1, 1, False)],
    )


def test_single_midnight_bar_yields_20_non_null_and_30_null_signals(spark):
    signals = calendar.calendar_signal(
        make_dataframe(spark, [(0, "A", 0, 7.0)], EPOCH_CLOSES_SCHEMA)
    )
    expected = [(day(end), False if end <= 20 else None) for end in range(1, 51)]
    assert_rows_equal(signals.select("result_date", "buy"), expected)


@pytest.mark.parametrize("lengths", [Lengths(1, 2), Lengths(3, 17)], ids=str)
@pytest.mark.parametrize("keys", [(), ("symbol",)], ids=str)
def test_calendar_signal_matches_builtin_window(spark, lengths, keys):
    bars = make_dataframe(spark, IRREGULAR_CLOSES, EPOCH_CLOSES_SCHEMA)
    end_s = F.unix_seconds("window.end")
    in_short_window = F.col("epoch_s") > end_s - (lengths.short + 1) * DAY
    expected = (
        bars.withColumn(
            "window",
            F.window(F.timestamp_seconds("epoch_s"), f"{lengths.long} days", "1 day"),
        )
        .groupBy(
            *keys, F.date_from_unix_date((end_s / DAY).cast("int")).alias("result_date")
        )
        .agg(
            F.avg(F.when(in_short_window, F.col("close_price"))).alias("ma_short"),
            F.avg("close_price").alias("ma_long"),
        )
    )
    assert_frames_equal(
        calendar.calendar_signal(bars, lengths, keys).drop("buy"), expected
    )


@pytest.mark.parametrize(
    "size_s, slide_s", [(10 * DAY, 4 * DAY), (DAY, DAY), (90_000, 7_000)]
)
def test_hopping_mean_matches_builtin_window(spark, size_s, slide_s):
    bars = make_dataframe(spark, IRREGULAR_CLOSES, EPOCH_CLOSES_SCHEMA)
    expected = (
        bars.groupBy(
            "symbol",
            F.window(
                F.timestamp_seconds("epoch_s"),
                f"{size_s} seconds",
                f"{slide_s} seconds",
            ),
        )
        .agg(F.count("*").alias("n"), F.avg("close_price").alias("mean"))
        .select("symbol", "window.*", "n", "mean")
    )
    result = calendar.hopping_mean(bars, size_s, slide_s)
    assert_frames_equal(result, expected.toDF(*result.columns))


def test_hopping_mean_skips_bars_when_slide_exceeds_window_size(spark):
    bars = make_dataframe(
        spark,
        [(0, "A", time, float(time)) for time in (0, 2, 3, 9, 10)],
        EPOCH_CLOSES_SCHEMA,
    )
    means = calendar.hopping_mean(bars, size_s=3, slide_s=10)
    assert_rows_equal(
        means.select(F.unix_seconds("window_start"), "n_bars", "mean_close"),
        [(0, 2, 1), (10, 1, 10)],
    )


def test_calendar_apply_passes_times_closes_and_window_end(spark):
    def short_window_mean(times, closes, end):
        short_closes = closes[times > end - 21 * 86_400]
        return short_closes.mean() if len(short_closes) else None

    bars = make_dataframe(spark, IRREGULAR_CLOSES, EPOCH_CLOSES_SCHEMA)
    result = calendar_apply(bars, 50, short_window_mean, "ma_short").drop("n_bars")
    assert_frames_equal(result, calendar.calendar_signal(bars).select(*result.columns))


def test_calendar_apply_does_not_copy_bars_per_window(spark):
    def get_base_array_size(times, closes, end):
        return float(closes.base.size)

    bars = spark.range(100).selectExpr(
        "'A' AS symbol", "id AS epoch_s", "double(id) AS close_price"
    )
    result = calendar_apply(bars, 50, get_base_array_size, "held")
    assert_rows_equal(result.select("n_bars", "held"), [(100, 100)] * 50)


@pytest.mark.parametrize("keys", [("symbol",), ()])
def test_calendar_apply_keeps_hot_key_windows_complete_and_sorted_across_arrow_batches(
    spark, keys
):
    def checksum(times, closes, end):
        return sum(
            position * (end - time + close)
            for position, (time, close) in enumerate(zip(times, closes), 1)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = IRREGULAR_CLOSES + [
        (0, "A", 60 * DAY + i % 9, float(i * i % 97)) for i in range(900)
    ]
    windows = {}
    for _, symbol, time, close in sorted(rows, key=lambda bar: bar[2:]):
        for end in range(time // DAY + 1, time // DAY + 51):
            windows.setdefault(((symbol,) * len(keys), end), []).append((time, close))
    assert_rows_equal(
        calendar_apply(
            make_dataframe(session, rows, EPOCH_CLOSES_SCHEMA),
            50,
            checksum,
            "digest",
            keys,
        ),
        [
            (*key, day(end), len(bars), checksum(*zip(*bars), end * DAY))
            for (key, end), bars in windows.items()
        ],
        tolerance=1e-12,
    )


@pytest.mark.parametrize("bars_per_run", [1, 100, 10**6])
def test_window_lists_are_independent_of_bars_per_run(spark, bars_per_run):
    windows = calendar.collect_window_lists(
        make_dataframe(spark, IRREGULAR_CLOSES, EPOCH_CLOSES_SCHEMA),
        7,
        bars_per_run=bars_per_run,
    )
    expected = {}
    for seq, symbol, time, _ in sorted(
        IRREGULAR_CLOSES, key=lambda bar: (bar[2], bar[0])
    ):
        for day_offset in range(1, 8):
            expected.setdefault((symbol, day(time // DAY + day_offset)), []).append(seq)
    actual = windows.select("symbol", "result_date", "bars.seq").collect()
    assert len(actual) == len(expected)
    assert {(symbol, date): seqs for symbol, date, seqs in actual} == expected


def test_hot_key_windows_are_distributed_across_partitions(default_spark):
    symbol = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.hex(F.col("id") % 300))
    bars = default_spark.range(30_000).select(
        symbol.alias("symbol"), (F.col("id") * 20).alias("epoch_s")
    )
    windows = calendar.collect_window_lists(bars, 50, bars_per_run=50_000).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = (
        windows.filter("symbol = 'HOT'")
        .groupBy("task")
        .agg(F.sum(F.size("bars")).alias("bars"))
    )
    largest, total = partition_sizes.agg(F.max("bars"), F.sum("bars")).first()
    assert total == 50 * 10_000
    assert largest < total / 3


def test_aggregate_window_lists_accepts_custom_array_column(spark):
    windows = spark.createDataFrame(
        [
            ("split", 50 * DAY, [(0, 1.0), (40 * DAY, None)]),
            ("split", 50 * DAY, [(30 * DAY, 3.0), (45 * DAY, float("nan"))]),
            ("empty", 50 * DAY, []),
        ],
        "symbol string, window_end_s long, quotes array<struct<epoch_s long, close_price double>>",
    )
    assert_rows_equal(
        calendar.aggregate_window_lists(windows, "quotes"),
        [
            ("split", day(50), 4, 2, 45 * DAY, 3, 2),
            ("empty", day(50), 0, 0, None, None, None),
        ],
    )


@pytest.mark.parametrize("count", [1, 40, 10_000])
def test_first_signals_matches_sort_and_limit(spark, count):
    bars = make_dataframe(spark, IRREGULAR_CLOSES, EPOCH_CLOSES_SCHEMA)
    expected = (
        calendar.calendar_signal(bars).orderBy(*calendar.RESULT_ORDER).limit(count)
    )
    assert_frames_equal(calendar.first_signals(bars, count).drop("rank"), expected)


def test_results_are_sorted_and_first_page_matches_leading_rows(spark, odd_dir):
    sort_keys = [
        (row.result_date, row.symbol)
        for row in calendar_windows.order_results(spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(
        sort_keys, key=lambda row: (row[0], row[1] is not None, (row[1] or "").encode())
    )
    page = calendar_windows.first_results(spark, odd_dir).collect()
    assert [(row.row_no, (row.result_date, row.symbol)) for row in page] == list(
        enumerate(sort_keys[:600], 1)
    )
