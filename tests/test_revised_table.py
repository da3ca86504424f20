"""Tests for PartitionOverwriteTable, which reuses unchanged partitions across table versions."""

from itertools import count

import pytest

from meancross.folders import Folder
from meancross.sinks.batch_tables import PartitionOverwriteTable
from tests.compare import assert_rows_equal


def add(table: PartitionOverwriteTable, batch_no: int, *values: int) -> None:
    new_df = table.spark.sql(
        f"SELECT explode(array({', '.join(map(str, values))})) AS n"
    )
    partitions = {str(value // 10) for value in values}
    table.revise(
        batch_no,
        partitions,
        lambda existing_df: existing_df.union(new_df).selectExpr(
            "n", "n div 10 AS part"
        ),
    )


@pytest.mark.parametrize("fatal_rename", range(5))
def test_crash_during_commit_causes_no_data_loss_or_partial_version(
    spark, tmp_path, monkeypatch, fatal_rename
):
    table = PartitionOverwriteTable(spark, str(tmp_path), "n int")
    original_rename = Folder.rename
    rename_counter = count()
    add(table, 0, 1, 11, 21)

    def rename_or_fail(*args):
        if next(rename_counter) == fatal_rename:
            raise OSError("made-up crash")
        original_rename(*args)

    monkeypatch.setattr(Folder, "rename", rename_or_fail)
    with pytest.raises(OSError, match="made-up crash"):
        add(table, 1, 12)
    assert len(list(tmp_path.glob("batch_no=*/part=*"))) in (0, 3)
    add(PartitionOverwriteTable(spark, str(tmp_path), "n int"), 1, 12)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("n"), [(1,), (11,), (12,), (21,)]
    )


def test_files_from_previous_run_remain_in_original_version(spark, tmp_path):
    add(PartitionOverwriteTable(spark, str(tmp_path), "n int"), 0, 1, 11)
    table = PartitionOverwriteTable(spark, str(tmp_path), "n int")
    for batch_no, value in enumerate([2, 12, 22], 1):
        add(table, batch_no, value)
    assert_rows_equal(table.read(), [(1,), (2,), (11,), (12,), (22,)])
    assert_rows_equal(spark.read.parquet(*table.leftovers()).select("n"), [(1,), (11,)])
