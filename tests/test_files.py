"""Tests for reading, writing and generating bar files."""

import csv
import os
from pathlib import Path

import numpy as np
import pytest

from meancross.functions.prices import round_to_long
from meancross.jobs import files, signals
from meancross.schemas import PRICE_COLUMNS
from meancross.sources import feeds
from meancross.sources.synthetic import (
    generate_multi_symbol_bars,
    generate_single_symbol_bars,
)
from meancross.sources.tables import read_table, table_path
from meancross.streaming.job import create_append_job
from tests.compare import assert_rows_equal, assert_frames_equal
from tests.made_up import BYTE_ORDER_MARK, HEADER, make_dataframe


@pytest.fixture
def small_splits(spark):
    """Return a session configured to read files in many small input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def read_records_in_filename_order(directory: Path) -> list[list[str]]:
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == HEADER.split(",")
        records += rows
    return records


def test_exported_files_are_standard_csv(spark, odd_dir, tmp_path):
    files.export_bars(
        spark, table_path(odd_dir, "daily_bars"), str(tmp_path / "export")
    )
    symbols = [
        row.symbol or "" for row in read_table(spark, odd_dir, "daily_bars").collect()
    ]
    assert sorted(
        record[6] for record in read_records_in_filename_order(tmp_path / "export")
    ) == sorted(symbols)


def test_archive_export_is_sorted_by_time_and_row_counts_reconcile(
    spark, data_dir, tmp_path
):
    exported = files.export_archive(
        spark, table_path(data_dir, "dated_bars"), str(tmp_path)
    )
    times = [
        int(record[0]) for record in read_records_in_filename_order(tmp_path / "bars")
    ]
    assert times == sorted(row.epoch_s for row in exported.collect())
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined_count > 0
    assert (
        len(times) + quarantined_count
        == read_table(spark, data_dir, "dated_bars").count()
    )


def test_volumes_round_half_away_from_zero_or_become_null(spark):
    cases = {
        0.5: 1,
        -2.5: -3,
        2.4999: 2,
        0.49999999999999994: 0,
        2.0**62: 2**62,
        -(2.0**63): -(2**63),
    }
    cases |= dict.fromkeys([None, float("inf"), float("nan"), 2.0**63])
    volumes = make_dataframe(spark, [(volume,) for volume in cases], "volume double")
    assert [
        row[0] for row in volumes.select(round_to_long("volume")).collect()
    ] == list(cases.values())


def test_file_job_accepts_all_complete_bars_from_exported_archive(
    spark, sample_dir, tmp_path
):
    exported = files.export_archive(
        spark, table_path(sample_dir, "dated_bars"), str(tmp_path / "export")
    )
    signals.run_file_signal(spark, str(tmp_path / "export/bars"), str(tmp_path / "run"))
    prices_are_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in PRICE_COLUMNS
    )
    complete_bars = exported.filter(
        f"{prices_are_finite} AND volume IS NOT NULL AND symbol <> ''"
    )
    assert complete_bars.count() > 0.9 * exported.count()
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "run/bars")).select(*complete_bars.columns),
        complete_bars,
    )


def test_symbols_with_commas_and_quotes_round_trip_from_generator_to_signal_job(
    spark, tmp_path
):
    symbols = ["A,B", "A,C", 'say "A"', '",']
    files.generate_feed(spark, str(tmp_path / "feed"), symbols, ticks=60)
    result = signals.run_row_signal(
        spark, str(tmp_path / "feed"), str(tmp_path / "signals")
    )
    assert_rows_equal(
        result.groupBy("symbol").count(), [(symbol, 11) for symbol in symbols]
    )


def test_exported_windows_contain_bars_listed_in_summaries(spark, odd_dir, tmp_path):
    summaries = files.export_windows(
        spark, table_path(odd_dir, "daily_bars"), str(tmp_path / "out"), days=3
    ).collect()
    bars_by_seq = {
        row.seq: row for row in read_table(spark, odd_dir, "daily_bars").collect()
    }
    exported = {
        (row.symbol, row.result_date): row.bars
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    }
    assert len(exported) == len(summaries)
    for window in summaries:
        expected = [bars_by_seq[int(seq)] for seq in window.seq_list.split(",")]
        actual = exported[window.symbol, window.result_date]
        assert [(bar.epoch_s, bar.close_price) for bar in actual] == [
            (bar.epoch_s, bar.close_price) for bar in expected
        ]


def test_generated_bars_depend_only_on_seed_symbol_and_tick(spark):
    single_symbol_df = generate_single_symbol_bars(spark, 300, seed=5, symbol="A")
    multi_symbol_df = generate_multi_symbol_bars(
        make_dataframe(spark, [("B",), ("A",)], "symbol string"), 20_003, seed=5
    )
    assert (
        multi_symbol_df.count()
        == multi_symbol_df.select("symbol", "tick").distinct().count()
        == 2 * 20_003
    )
    assert_frames_equal(
        multi_symbol_df.filter("symbol = 'A' AND tick < 300"), single_symbol_df
    )
    for other_df in (
        generate_single_symbol_bars(spark, 300, seed=6, symbol="A"),
        multi_symbol_df.filter("symbol = 'B'"),
    ):
        assert (
            single_symbol_df.drop("symbol").intersect(other_df.drop("symbol")).isEmpty()
        )


def test_generated_feed_files_are_sorted_by_tick_and_match_returned_bars(
    spark, tmp_path
):
    bars = files.generate_feed(spark, str(tmp_path / "feed"), ["A", "B, C"], ticks=500)
    records = read_records_in_filename_order(tmp_path / "feed")
    assert [int(record[0]) for record in records] == sorted([*range(500)] * 2)
    assert_rows_equal(
        bars,
        [(int(row[0]), *map(float, row[1:5]), int(row[5]), row[6]) for row in records],
        tolerance=0,
    )


@pytest.mark.parametrize("read_once", [False, True])
def test_small_files_get_line_numbers_without_counting_pass(
    spark, tmp_path, monkeypatch, read_once
):
    file_contents = {
        "d e.csv": "h\r\n1\r\r2\n\n",
        "c%41.csv": "\n3",
        "b.csv": "",
        "a.csv": f"{BYTE_ORDER_MARK}h\n4\r\n",
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, text) in enumerate(file_contents.items(), 1):
        (tmp_path / "in" / name).write_bytes(text.encode())
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    monkeypatch.delattr(feeds, "split_lines")
    feed = feeds.read_csv_feed(spark, str(tmp_path / "in"), read_once=read_once)
    lines = (
        create_append_job(feed, str(tmp_path / "job"), "lines")
        .run_to_end()
        .orderBy("seq")
        .collect()
    )
    assert [(line.line_no, line.line_text) for line in lines] == [
        *enumerate(["1", "", "2", ""], 2),
        (2, "3"),
        (2, "4"),
    ]
    assert len({line.seq for line in lines} - {None}) == len(lines)


def test_generated_files_are_read_back_in_splits(small_splits, tmp_path):
    bars = files.generate_bars(small_splits, str(tmp_path / "bars"), rows=2_000)
    by_partition = bars.selectExpr("spark_partition_id() AS task").groupBy("task")
    assert max(row["count"] for row in by_partition.count().collect()) < 100
    assert_rows_equal(
        bars, generate_single_symbol_bars(small_splits, 2_000).collect(), tolerance=0
    )
