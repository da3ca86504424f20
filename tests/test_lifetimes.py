"""Tests for event-lifetime signals and temporal joins."""

import random

import pytest

from meancross import Lengths
from meancross.operators.joins import as_of_join, overlap_join
from meancross.operators.moving import SIGNAL_COLUMNS, row_signal
from tests.compare import assert_rows_equal
from tests.made_up import make_dataframe

SMALL_WINDOWS = Lengths(2, 4)
THREE_BARS = [(1, "A", 0, 10.0), (2, "A", 1, 20.0), (3, "A", 5, 60.0)]


def generate_sparse_bars(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (seq, "A", rng.randrange(-400, 400), rng.uniform(5, 15)) for seq in range(count)
    ]


@pytest.mark.parametrize("bin_ticks", [1, 7, 1_000])
def test_overlap_join_returns_each_pair_once_for_any_bin_size(spark, bin_ticks):
    rng = random.Random(2)
    left, right = (
        [
            (row_id, start, start + rng.randrange(20))
            for row_id, start in enumerate(rng.choices(range(-60, 60), k=80))
        ]
        for _ in range(2)
    )
    joined = overlap_join(
        make_dataframe(spark, left, "a long, valid_from long, valid_to long"),
        make_dataframe(spark, right, "b long, valid_from long, valid_to long"),
        bin_ticks,
    )
    candidate_pairs = [
        (a[0], b[0], max(a[1], b[1]), min(a[2], b[2])) for a in left for b in right
    ]
    assert_rows_equal(joined, [pair for pair in candidate_pairs if pair[2] < pair[3]])


def test_as_of_join_matches_latest_update_without_lookahead(spark):
    left_df = make_dataframe(
        spark, [(1, None), (2, 4), (3, 5), (4, 8), (5, 10**12)], "seq long, tick long"
    )
    updates = [(5, 1, "first"), (5, 9, None), (9, 2, "newest"), (None, 3, "untimed")]
    joined = as_of_join(
        left_df,
        ("tick", "seq"),
        make_dataframe(spark, updates, "at long, id long, note string"),
        ("at", "id"),
    )
    assert_rows_equal(
        joined.select("seq", "id", "note"),
        [
            (1, None, None),
            (2, None, None),
            (3, 9, None),
            (4, 9, None),
            (5, 2, "newest"),
        ],
    )
