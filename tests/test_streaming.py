"""Test that streaming jobs match batch results regardless of micro-batch boundaries, restarts or crashes."""

from collections.abc import Callable
from dataclasses import replace
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meancross import Lengths
from meancross.operators.calendar import calendar_signal
from meancross.sinks.batch_tables import BatchTable, PartitionedTable
from meancross.sources.replay import replay, replay_copies
from meancross.sources.slices import slice_by_range
from meancross.streaming import cleaning
from meancross.streaming.job import StreamJob, create_append_job
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.made_up import (
    BAR_SCHEMA,
    DAY,
    TICK_CLOSES_SCHEMA,
    make_dataframe,
    generate_skewed_closes,
)

SMALL_WINDOWS = Lengths(2, 4)
ROWS = generate_skewed_closes(400)
# One batch is shorter than a window and one is empty.
BATCHES = [ROWS[:3], ROWS[3:3], ROWS[3:250], ROWS[250:]]
DELIVERY_SCHEMA = "delivery int, symbol string, epoch_s long, close_price double"
DELIVERIES = [
    [(delivery_no, "A", day * DAY, float(close)) for day, close in bars]
    for delivery_no, bars in enumerate(
        [[(0, 10), (1, 20)], [(10, 30)], [(11, 40)], [(1, 90), (9, 60)]]
    )
]


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, path, schema):
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        path.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, rows):
        make_dataframe(self._spark, rows, self._schema).write.mode("append").parquet(
            self._path
        )


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch) -> Callable[..., StreamJob]:
    """Return a runner that restarts a job for each batch and crashes it after every table commit in the last batch."""
    original_commit = BatchTable._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("made-up crash")

    def run_job(job_factory, batches, schema=TICK_CLOSES_SCHEMA):
        source = FileStreamSource(spark, tmp_path / "inbox", schema)
        crash_count = 0
        for rows in batches[:-1]:
            source.deliver(rows)
            job_factory(source.stream, str(tmp_path / "job")).catch_up()
        source.deliver(batches[-1])
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "_commit", commit_then_fail)
            while True:
                job = job_factory(source.stream, str(tmp_path / "job"))
                try:
                    job.catch_up()
                    break
                except (StreamingQueryException, OSError) as error:
                    crash_count += 1
                    assert "made-up crash" in str(error) and crash_count < 5
        assert crash_count > 0
        assert not (tmp_path / "job/checkpoint/state").exists()
        return job

    return run_job


@pytest.fixture
def opened_parts(monkeypatch) -> list[set[str]]:
    """Record the partition directories scanned each time a job reads a history table."""
    scanned_partitions = []
    original_read_parts = PartitionedTable.read_parts

    def read_and_record_partitions(*args):
        df = original_read_parts(*args)
        scanned_partitions.append(
            {"/".join(path.split("/")[-4:-1]) for path in df.inputFiles()}
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read_parts", read_and_record_partitions)
    return scanned_partitions


def replay_batches(spark, tmp_path, batches, schema=TICK_CLOSES_SCHEMA):
    return replay(
        [make_dataframe(spark, rows, schema) for rows in batches],
        str(tmp_path / "feed"),
    )


def test_out_of_order_bars_are_quarantined_across_crashes(
    spark, tmp_path, run_with_crashes
):
    job = run_with_crashes(cleaning.in_order_job, BATCHES)
    expected = [
        row
        for rows in brute_force.group_by_symbol(ROWS)
        for row in brute_force.lateness(rows)
    ]
    assert_rows_equal(job.result(), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "job/dropped")).drop("batch_no")
    assert_rows_equal(quarantined_df, [row for row in expected if row[-1] > 0])


def test_removes_duplicates_and_keeps_restated_bars_across_crashes(run_with_crashes):
    bar = (0, None, float("nan"), -0.0, 2.0, None, None)
    restated = (0, None, float("nan"), -0.0, 3.0, None, None)
    batches = [
        [(2, *bar), (1, *bar)],
        [(3, None, *bar[1:])],
        [(4, *bar), (6, *restated), (5, *restated)],
    ]
    result = run_with_crashes(
        cleaning.first_seen_job, batches, f"seq long, epoch_s long, {BAR_SCHEMA}"
    ).result()
    assert_rows_equal(result, [(1, *bar), (5, *restated)])
    assert str(result.first().low_price) == "-0.0"


def test_deduplication_scans_only_time_partitions_in_current_batch(
    spark, tmp_path, opened_parts
):
    bar = (1.0, 1.0, 1.0, 1.0, 1, "A")
    batches = [
        [(epoch_s, epoch_s, *bar) for epoch_s in (5, 105, 205)],
        [(300, 105, *bar), (301, 110, *bar)],
    ]
    bars = replay_batches(
        spark, tmp_path, batches, f"seq long, epoch_s long, {BAR_SCHEMA}"
    )
    deduplicated_df = cleaning.first_seen_job(
        bars, str(tmp_path / "job"), part_span=100
    ).run_to_end()
    assert_rows_equal(deduplicated_df.select("seq"), [(5,), (105,), (205,), (301,)])
    assert opened_parts == [set(), {"bars/batch_no=0/part=1"}]


@pytest.mark.parametrize("copies", [1, 3])
def test_replay_copies_preserves_order_across_batches(spark, tmp_path, copies):
    stream = replay_copies(
        make_dataframe(spark, ROWS[::-1], TICK_CLOSES_SCHEMA),
        str(tmp_path / "feed"),
        copies,
        batches=4,
    )
    create_append_job(stream, str(tmp_path / "job"), "received").run_to_end()
    received = (
        spark.read.parquet(str(tmp_path / "job/received"))
        .orderBy("batch_no", "replay_no")
        .collect()
    )
    sent = [(copy_no, *row) for copy_no in range(1, copies + 1) for row in ROWS]
    assert [row[:-1] for row in received] == [
        (replay_no, *row) for replay_no, row in enumerate(sent, 1)
    ]
    assert {row.batch_no for row in received} == {0, 1, 2, 3}


def test_slice_by_range_returns_three_slices_for_single_row(spark):
    assert sorted(
        slice_df.count()
        for slice_df in slice_by_range(
            make_dataframe(spark, ROWS[:1], TICK_CLOSES_SCHEMA)
        )
    ) == [0, 0, 1]
