"""Tests that distributed iterative sigma clipping matches a pure-Python reference implementation."""

import random
from statistics import fmean, pstdev

from meancross.analytics.outliers import clip_outliers
from tests.brute_force import group_by_symbol
from tests.compare import assert_rows_equal
from tests.made_up import EPOCH_CLOSES_SCHEMA, make_dataframe

RNG = random.Random(4)
CLOSES = {
    None: [*(RNG.gauss(50, 1) for _ in range(300)), 5e3, 5e5, -5e7],
    "masked": [*(RNG.uniform(9, 11) for _ in range(30)), 100.0, 10_000.0],
    "flat": [62.58] * 40,
    "nearly flat": [*[0.1] * 40, 0.1 + 1e-15],
    "single": [-1.0],
}
ROWS = [
    (index, symbol, index, close)
    for symbol, closes in CLOSES.items()
    for index, close in enumerate(closes)
]


def test_clip_outliers_matches_reference_implementation(spark):
    summary, removed = [], []
    for rows in group_by_symbol(ROWS):
        inliers, passes = rows, 0
        while True:
            mean, stddev = fmean(row[3] for row in inliers), pstdev(
                row[3] for row in inliers
            )
            outliers = [
                row
                for row in inliers
                if abs(row[3] - mean) > 3 * stddev + 1e-9 * abs(mean)
            ]
            if not outliers:
                break
            inliers, passes, removed = (
                [row for row in inliers if row not in outliers],
                passes + 1,
                removed + outliers,
            )
        summary.append((rows[0][1], len(rows), len(rows) - len(inliers), passes, mean))
    assert max(row[3] for row in summary) >= 3

    result = clip_outliers(make_dataframe(spark, ROWS, EPOCH_CLOSES_SCHEMA))
    assert_rows_equal(result.summary.drop("block_date"), summary)
    assert_rows_equal(result.removed, removed)
