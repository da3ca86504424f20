"""Tests for batch table sinks and scratch paths."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meancross.folders import Folder
from meancross.scratch import SHARED_DIR_CONF, scratch_path
from meancross.sinks.batch_tables import (
    AppendTable,
    PartitionedTable,
    PublishedTable,
    SnapshotTable,
    UpsertTable,
)
from tests.compare import assert_rows_equal
from tests.made_up import make_dataframe

SCHEMA = "key long, value long"


def add_values(stored):
    return stored.groupBy("key").agg(F.sum("value").alias("value"))


def list_folders(root: Path, pattern: str) -> list[str]:
    return sorted(str(path.relative_to(root)) for path in root.glob(pattern))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(0, make_dataframe(spark, [(1, 1)], SCHEMA))
    table.append(0, make_dataframe(spark, [(9, 9)], SCHEMA))
    fail_on_last_row = F.when(
        F.col("id") == 7, F.raise_error("made-up failure")
    ).otherwise(F.col("id"))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(
            1,
            spark.range(8).select(
                F.col("id").alias("key"), fail_on_last_row.alias("value")
            ),
        )
    assert not table.has(1)
    table.append(1, make_dataframe(spark, [(2, 2)], SCHEMA))
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    assert_rows_equal(table.read(before=1), [(1, 1)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(1, 1, 0), (2, 2, 1)])


def test_snapshot_table_deletes_only_its_own_stale_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        0, make_dataframe(spark, [(0, 0)], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_no in range(1, 5):
        table.replace(batch_no, make_dataframe(spark, [(batch_no, 0)], SCHEMA))
    assert_rows_equal(table.read(), [(4, 0)])
    assert_rows_equal(table.read(before=4), [(3, 0)])
    assert table.batch_numbers() == [0, 3, 4]


def test_parquet_read_of_published_table_returns_only_current_version(spark, tmp_path):
    for batch_no in range(4):
        table = PublishedTable(spark, str(tmp_path), SCHEMA)
        table.replace(batch_no, make_dataframe(spark, [(batch_no, 0)], SCHEMA))
        assert_rows_equal(
            spark.read.parquet(str(tmp_path)).drop("batch_no"), [(batch_no, 0)]
        )
    assert_rows_equal(table.read(before=3), [(2, 0)])
    assert table.leftovers() == [
        f"{tmp_path}/_superseded-0",
        f"{tmp_path}/_superseded-1",
    ]


def test_published_table_recovers_from_crash_during_version_swap(
    spark, tmp_path, monkeypatch
):
    def fail_on_publish(folder, name, new_name, original_rename=Folder.rename):
        if new_name.startswith("batch_no="):
            raise OSError("made-up crash")
        original_rename(folder, name, new_name)

    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.replace(0, make_dataframe(spark, [(0, 0)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename", fail_on_publish)
        table.replace(1, make_dataframe(spark, [(1, 0)], SCHEMA))
    assert_rows_equal(table.read(), [(0, 0)])
    table.replace(1, make_dataframe(spark, [(1, 0)], SCHEMA))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(1, 0, 1)])


def test_partitioned_table_reads_only_requested_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.shiftright("key", 4))
    for batch_no in range(3):
        table.append(
            batch_no, make_dataframe(spark, [(1, batch_no), (17, batch_no)], SCHEMA)
        )
        assert table.read_parts([0]).count() == batch_no + 1
    pruned_df = table.read_parts([1, 5], lambda batch_no: batch_no < 2)
    assert_rows_equal(pruned_df, [(17, 0), (17, 1)])
    assert len(pruned_df.inputFiles()) == 2


def test_upsert_is_incremental_and_idempotent_across_compactions(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark, str(tmp_path), SCHEMA, F.shiftright("key", 4), add_values
        )

    open_table().upsert(7, make_dataframe(spark, [(1, 10), (2, 20), (17, 30)], SCHEMA))
    table = open_table()
    table.upsert(-3, make_dataframe(spark, [(1, 5)], SCHEMA))
    table.upsert(4, make_dataframe(spark, [], SCHEMA))
    open_table().upsert(-3, make_dataframe(spark, [(1, 5)], SCHEMA))
    assert open_table().stored().count() == 4

    table.compact()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("key", "value"),
        [(1, 15), (2, 20), (17, 30)],
    )
    assert list_folders(tmp_path, "_changes/batch_no=*") == ["_changes/batch_no=7"]
    assert table.leftovers() == [f"{tmp_path}/_changes/batch_no=7"]
    for change_id in (-3, 7, 8):
        open_table().upsert(change_id, make_dataframe(spark, [(17, 1)], SCHEMA))
    assert_rows_equal(open_table().read(), [(1, 15), (2, 20), (17, 31)])
    assert_rows_equal(open_table().read(parts={1}), [(17, 31)])


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = scratch_path(spark, "rows")
    second = scratch_path(spark, "rows")
    assert first != second
    assert not Path(first).exists()
    assert first.startswith(spark.conf.get(SHARED_DIR_CONF, ""))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF):
        scratch_path(mock_spark, "rows")
