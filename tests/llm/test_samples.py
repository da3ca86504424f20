"""Tests for hash-based sampling, which returns the first rows of a full sort while sorting few extra rows."""

import pytest
from pyspark.sql import functions as F

from meancross.llm.frames import balanced_sample, sample_by_hash


@pytest.mark.parametrize(
    "count, distinct", [(0, 1), (30, 30), (20_000, 20_000), (20_000, 3)]
)
def test_sample_by_hash_matches_full_sort_and_limit(spark, count, distinct):
    df = spark.range(count).withColumn("key", F.col("id") % distinct)
    hash_col = F.xxhash64("key")
    assert (
        sample_by_hash(df, hash_col, 100).collect()
        == df.orderBy(hash_col, "id").limit(100).collect()
    )


def test_sample_by_hash_includes_int64_boundary_values(spark):
    hashes = [-(2**63), -(2**63) + 1, 0, 2**63 - 1]
    df = spark.range(1).select(F.explode(F.lit(hashes[::-1])).alias("draw"))
    for sample_size in (1, 4):
        assert [
            row.draw for row in sample_by_hash(df, F.col("draw"), sample_size).collect()
        ] == hashes[:sample_size]


def test_balanced_sample_is_independent_of_partitioning(spark):
    df = spark.range(20_000)
    is_minority = F.col("id") % 1_000 == 0
    sample = sorted(balanced_sample(df, is_minority, 100).collect())
    assert (len(sample), sum(row.id % 1_000 == 0 for row in sample)) == (70, 20)
    assert sample == sorted(
        balanced_sample(df.repartition(13), is_minority, 100).collect()
    )
