"""Blocked Bloom filters built and probed using only DataFrame functions.

A filter is a table of 4 KB bitmaps. A key's hash selects one bitmap and a few bits in it, so a probe is a single
equi-join. The filter grows with the number of keys. While it is small enough to broadcast, probing needs no shuffle;
beyond that (about 270 million keys) it falls back to a shuffle hash join with identical results.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import unique_column_name
from meancross.scratch import materialize

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
BITS_PER_BITMAP = 32_768
# Together these give a false positive rate of about 1 in 200.
CELLS_PER_KEY, PROBES = 16, 3
MAX_BROADCAST_BITMAPS = 1 << 17


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a materialized `bitmaps` table (number, bitmap). All-zero bitmaps are omitted."""

    bitmaps: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, min_times: int = 1) -> "BloomFilter":
        """Build a filter of keys occurring at least `min_times`. Reads `df` twice, so materialize expensive inputs.

        A bit is set if at least that many rows hash to it. Counts are partially aggregated before the shuffle, so
        hot keys do not cause skew.
        """
        num_bitmaps = max(1, math.ceil(df.count() * CELLS_PER_KEY / BITS_PER_BITMAP))
        hashed = df.select(F.xxhash64(key).alias("hash"))
        bitmaps = (
            hashed.select(
                F.pmod("hash", F.lit(num_bitmaps)).alias("number"),
                F.explode(F.array(_bit_positions("hash"))).alias("cell"),
            )
            .groupBy("number", "cell")
            .count()
            .filter(F.col("count") >= min_times)
            .groupBy("number")
            .agg(F.bitmap_construct_agg("cell").alias("bitmap"))
        )
        return cls(materialize(bitmaps), num_bitmaps)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key is definitely absent."""
        hash_col, index_col, bitmap_col = (
            unique_column_name(df, name) for name in ("key_hash", "bitmap_no", "bitmap")
        )
        bitmaps = self.bitmaps.toDF(index_col, bitmap_col)
        lookup = (
            F.broadcast(bitmaps)
            if self.size <= MAX_BROADCAST_BITMAPS
            else bitmaps.hint("shuffle_hash")
        )
        join_condition = F.pmod(hash_col, F.lit(self.size)) == F.col(index_col)
        probed = df.withColumn(hash_col, F.xxhash64(key)).join(
            lookup, join_condition, "left"
        )
        all_bits_set = reduce(
            operator.and_,
            (_is_set(bitmap_col, position) for position in _bit_positions(hash_col)),
        )
        might_contain = F.coalesce(all_bits_set, F.lit(False))
        return probed.filter(might_contain).drop(
            hash_col, index_col, bitmap_col
        ), probed.filter(~might_contain).drop(hash_col, index_col, bitmap_col)


def _bit_positions(hash_col: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(hash_col, F.lit(probe)), F.lit(BITS_PER_BITMAP))
        for probe in range(PROBES)
    ]


def _is_set(bitmap_col: str, position: Column) -> Column:
    byte = F.substring(bitmap_col, (F.shiftright(position, 3) + 1).cast("int"), 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
        == 1
    )
