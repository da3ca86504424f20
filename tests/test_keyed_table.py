"""Tests for the keyed state table, which writes state only for updated keys."""

from meancross.sinks.batch_tables import KeyedStateTable, SnapshotTable
from tests.compare import assert_rows_equal
from tests.made_up import make_dataframe

SCHEMA = "symbol string, value long"


def test_retains_latest_rows_per_key_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("meancross.sinks.batch_tables.BATCHES_PER_FOLD", 2)
    state = [("A", 0), ("B", 0), (None, 0)]
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        0, make_dataframe(spark, state, SCHEMA)
    )
    table = KeyedStateTable(spark, str(tmp_path), SCHEMA, ["symbol"])
    for batch_no, rows in enumerate(
        [[("A", 1), ("A", 1)], [(None, 2)], [], [("C", 4)], [("A", 5)]], 1
    ):
        for _ in range(2):
            table.replace(batch_no, make_dataframe(spark, rows, SCHEMA))
        assert_rows_equal(table.read(before=batch_no), state)
        state = [row for row in state if row[0] not in dict(rows)] + rows
    assert_rows_equal(table.read(), state)
    assert_rows_equal(
        table.read(keys_of=make_dataframe(spark, [(None, 9), ("A", 9)], SCHEMA)),
        [(None, 2), ("A", 5)],
    )
    assert table.batch_numbers() == [0, 4, 5]
