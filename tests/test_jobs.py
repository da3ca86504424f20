"""End-to-end tests for job inputs, validation, output files and the CLI.

All bar files, including their malformed lines, are synthetic test data.
"""

import inspect
import logging
import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meancross import Lengths, cli
from meancross.jobs import feeds, signals
from meancross.operators.moving import SIGNAL_COLUMNS
from meancross.operators.sweep import explode_intervals
from meancross.plans import sql_parts as sql
from meancross.plans import streams
from meancross.plans.feed_quality import FEED_GAPS_SQL
from meancross.sources.tables import read_table, table_path
from tests import brute_force
from tests.compare import assert_rows_equal, assert_frames_equal, run_sql
from tests.made_up import DAY, HEADER, SCHEMAS, make_dataframe, generate_skewed_closes

SMALL_WINDOWS = Lengths(2, 4)
ROWS = [
    (line_no, row[1] or "C", *row[2:])
    for line_no, row in enumerate(generate_skewed_closes(90), 2)
]
SIGNAL_JOBS = [
    job for job in cli.JOBS.values() if "short" in inspect.signature(job).parameters
]
LATENESS_SQL = f"SELECT seq, behind_ticks AS lateness FROM ({streams.STREAM_DROP_OUT_OF_ORDER_SQL})"
SETTLED_TICKS_SQL = f"""
FROM ({streams.STREAM_SNAPSHOT_SIGNAL_SQL}) WHERE at_tick < (SELECT max(tick) FROM {sql.FIRM_TICKS})"""
CLOSED_WINDOWS_SQL = f"FROM {sql.CALENDAR_SIGNALS} WHERE epoch(result_date) < (SELECT max(epoch_s) FROM {sql.DAILY_BARS})"


def write_bar_file(path, rows) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                HEADER,
                *(
                    f"{time},1,1,1,{close},1,{symbol},,,"
                    for _, symbol, time, close in rows
                ),
            ]
        )
    )
    return str(path)


def run_job_incrementally(job, input_dir, file_batches) -> None:
    """Run a job on an empty directory, then after each batch of files. File names sort in reverse mtime order."""
    input_dir.mkdir()
    assert job().isEmpty()
    mtimes = iter(range(1, 9))
    for files in file_batches:
        for rows, mtime in zip(files, mtimes):
            os.utime(
                write_bar_file(input_dir / f"[{9 - mtime}] bars.csv", rows),
                (mtime, mtime),
            )
        job()


@pytest.mark.parametrize("job", SIGNAL_JOBS)
def test_jobs_reject_invalid_lengths_and_missing_input(spark, tmp_path, job):
    missing_path = str(tmp_path / "missing")
    output = str(tmp_path / "output")
    if "actions" in inspect.signature(job).parameters:
        job = partial(job, actions=missing_path)
    with pytest.raises(ValueError, match="0 < short < long"):
        job(spark, missing_path, output, 50, 20)
    with pytest.raises((FileNotFoundError, AnalysisException), match="missing"):
        job(spark, missing_path, output)
    assert not list(tmp_path.iterdir())


def test_existing_output_is_not_overwritten(spark, tmp_path):
    source = write_bar_file(tmp_path / "bars.csv", ROWS)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        signals.run_row_signal(spark, source, str(tmp_path))
    assert (tmp_path / "bars.csv").exists()


def test_csv_file_is_processed_in_line_order(spark, tmp_path):
    source = write_bar_file(tmp_path / "bars.csv", ROWS)
    result = signals.run_global_signal(
        spark, source, str(tmp_path / "out"), SMALL_WINDOWS.short, SMALL_WINDOWS.long
    )
    assert_rows_equal(
        result,
        [
            (1, row[0], row[2], *row[4:])
            for row in brute_force.row_signals([ROWS], SMALL_WINDOWS)
        ],
    )


def test_snapshot_job_reads_csv_directory(spark, tmp_path):
    write_bar_file(tmp_path / "in/a.csv", ROWS[:40])
    write_bar_file(tmp_path / "in/b.csv", ROWS[40:])
    result = signals.run_snapshot_signal(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        SMALL_WINDOWS.short,
        SMALL_WINDOWS.long,
    )
    assert_rows_equal(
        explode_intervals(result, "tick").select("tick", *SIGNAL_COLUMNS),
        brute_force.tick_signals(ROWS, SMALL_WINDOWS),
    )


def test_file_job_quarantines_malformed_lines_and_logs_summary(spark, tmp_path, caplog):
    source = write_bar_file(tmp_path / "in/bars.csv", [*ROWS, (0, "A", 1, "N/A")])
    with caplog.at_level(logging.INFO, logger="meancross"):
        result = signals.run_file_signal(
            spark,
            source,
            str(tmp_path / "out"),
            SMALL_WINDOWS.short,
            SMALL_WINDOWS.long,
        )
    expected = [
        (1, *row[:3], *row[4:])
        for row in brute_force.row_signals(
            brute_force.group_by_symbol(ROWS), SMALL_WINDOWS
        )
    ]
    assert_rows_equal(result, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        [(1, 92, "1,1,1,1,N/A,1,A,,,", "price")],
    )
    assert caplog.messages == [
        f"Run finished: {len(expected)} signals written, 1 lines quarantined"
    ]


def test_signal_log_writes_two_lines_per_signal(spark, tmp_path):
    source = write_bar_file(
        tmp_path / "in/bars.csv",
        [(0, "É", time, close) for time, close in ((5, 1), (6, 2))],
    )
    signals.run_signal_log(spark, source, str(tmp_path / "out"), short=1, long=2)
    text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.glob("out/log/*.txt")
    )
    assert (
        text
        == "Date: 6, Name: É, Buy: true\ndate: 6 short_average: 2.0 long average: 1.5\n"
    )


def test_calendar_table_is_sorted_by_date(spark, odd_dir, tmp_path):
    signals.run_calendar_signal(
        spark, table_path(odd_dir, "daily_bars"), str(tmp_path / "out")
    )
    paths = sorted(tmp_path.glob("out/*.parquet"))
    dates = [
        date
        for path in paths
        for date in pq.read_table(path)["result_date"].to_pylist()
    ]
    assert len(paths) > 1
    assert dates == sorted(dates)


def test_archive_job_quarantines_full_rows_with_invalid_dates(spark, tmp_path):
    dates = [
        "2011-03-01",
        None,
        "",
        "2011-02-30",
        "3/7/2011",
        " 2011-03-01",
        "1899-12-31",
    ]
    rows = [
        (date, 1.0, 2.0, 0.5, float(index), 10.5, "A")
        for index, date in enumerate(dates)
    ]
    make_dataframe(spark, rows, SCHEMAS["dated_bars"]).write.parquet(
        str(tmp_path / "archive")
    )
    result = signals.run_archive_signal(
        spark, str(tmp_path / "archive"), str(tmp_path / "out")
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out/quarantine")), rows[1:])
    assert_rows_equal(result.groupBy("ma_long").count(), [(0.0, 50)])


def test_lifetime_job_supports_custom_tick_duration(spark, tmp_path):
    source = write_bar_file(
        tmp_path / "in/bars.csv",
        [(0, "A", 3_700, 1), (0, "A", 100, 9), (0, "A", 7_200, 3)],
    )
    result = signals.run_lifetime_signal(
        spark, source, str(tmp_path / "out"), short=1, long=2, tick_seconds=3_600
    )
    assert_rows_equal(
        result.select(
            F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), *SIGNAL_COLUMNS
        ),
        [(3_600, 7_200, 1, 1, False), (7_200, 10_800, 3, 2, True)],
    )


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (feeds.follow_row_signal, "tick_bars", streams.STREAM_SLIDING_STATE_SQL),
        (feeds.follow_global_signal, "firm_ticks", streams.STREAM_GLOBAL_SIGNAL_SQL),
        (feeds.follow_crossings, "tick_bars", streams.STREAM_CROSSOVER_ALERTS_SQL),
        (feeds.follow_latest_signal, "tick_bars", streams.STREAM_LATEST_SIGNAL_SQL),
        (feeds.follow_first_seen, "daily_bars", streams.STREAM_DEDUP_BARS_SQL),
        (feeds.follow_in_order, "tick_bars", LATENESS_SQL),
        (feeds.follow_snapshot_signal, "firm_ticks", SETTLED_TICKS_SQL),
        (feeds.follow_calendar_signal, "daily_bars", CLOSED_WINDOWS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_jobs_process_available_files(
    default_spark, odd_dir, tmp_path, job, table, statement
):
    read_table(default_spark, odd_dir, table).write.parquet(str(tmp_path / "feed"))
    result = job(default_spark, str(tmp_path / "feed"), str(tmp_path / "job"))
    expected = run_sql(statement, odd_dir)
    assert_frames_equal(result.select(*expected.column_names), expected)


def test_incremental_csv_feed_emits_all_ticks_after_end_of_input(
    default_spark, tmp_path
):
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    job = partial(
        feeds.follow_snapshot_signal,
        default_spark,
        *paths,
        SMALL_WINDOWS.short,
        SMALL_WINDOWS.long,
    )
    run_job_incrementally(
        job, tmp_path / "in", [[ROWS[:20], ROWS[20:45], ROWS[45:70]], [ROWS[70:]]]
    )
    options = [
        "--source",
        paths[0],
        "--output",
        paths[1],
        "--short",
        "2",
        "--long",
        "4",
        "--file-format",
        "csv",
    ]
    cli.main(["follow-snapshot-signal", *options, "--end-input"])
    on_time_rows = [row for row in brute_force.lateness(ROWS) if row[-1] == 0]
    assert_rows_equal(job(), brute_force.tick_signals(on_time_rows, SMALL_WINDOWS))


def test_cli_runs_signal_job_on_generated_feed(default_spark, tmp_path):
    feed = str(tmp_path / "feed")
    output = str(tmp_path / "signals")
    cli.main(
        [
            "generate-feed",
            "--output",
            feed,
            "--symbols",
            "A",
            "B",
            "--ticks",
            "30",
            "--seed",
            "3",
        ]
    )
    cli.main(
        [
            "row-signal",
            "--source",
            feed,
            "--output",
            output,
            "--short",
            "5",
            "--long",
            "11",
        ]
    )
    result = default_spark.read.parquet(output)
    assert_rows_equal(
        result.groupBy("symbol").agg(F.min("tick"), F.count("*")),
        [("A", 10, 20), ("B", 10, 20)],
    )


def test_cli_lists_and_runs_builtin_queries(default_spark, odd_dir, tmp_path, capsys):
    cli.main(["list-queries"])
    assert "feed_gaps: The pauses" in capsys.readouterr().out
    path_args = ["--data-dir", odd_dir, "--output", str(tmp_path / "gaps")]
    with pytest.raises(ValueError, match="no query named gaps"):
        cli.main(["run-query", "--name", "gaps", *path_args])
    cli.main(["run-query", "--name", "feed_gaps", *path_args])
    assert_frames_equal(
        default_spark.read.parquet(str(tmp_path / "gaps")),
        run_sql(FEED_GAPS_SQL, odd_dir),
    )


@pytest.mark.parametrize("name", cli.JOBS)
def test_cli_prints_help_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"meancross {name}" in capsys.readouterr().out


def get_updated_state_symbols(job, spark, tmp_path) -> set[str]:
    """Run a batch with symbols A and B, then one with only A, and return the symbols in the second state write."""
    for file_no, symbols in enumerate(("AB", "A"), 1):
        rows = [(0, symbol, file_no * DAY, 1) for symbol in symbols]
        os.utime(
            write_bar_file(tmp_path / f"in/{file_no}.csv", rows), (file_no, file_no)
        )
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1)
    return set(pq.read_table(tmp_path / "out/carried/batch_no=1")["symbol"].to_pylist())
