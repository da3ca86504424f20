"""Deterministic synthetic bars for load tests.

Each price is derived from a hash of the seed, symbol, tick and column name, so it is independent of
partitioning and of which other bars are generated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.schemas import PRICE_COLUMNS
from meancross.sinks.files import range_partition

# Price levels are evenly spaced from the lowest to the highest price; volume is constant.
LOWEST_PRICE = 10
HIGHEST_PRICE = 25
PRICE_LEVELS = 1500
VOLUME = 100_000
DEFAULT_SYMBOL = "ABCD"
DEFAULT_ROWS = 1_000_000

ROWS_PER_TASK = 5_000_000
MAX_BLOCKS_PER_SYMBOL = 10_000


def generate_single_symbol_bars(
    spark: SparkSession,
    num_rows: int = DEFAULT_ROWS,
    seed: int = 0,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Generate one bar per tick from 0 to `num_rows - 1`, sorted by tick. The four prices are drawn independently."""
    _require_non_negative_count(num_rows)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    ticks_df = spark.range(0, num_rows, 1, num_partitions).select(
        F.col("id").alias("tick"), F.lit(symbol).alias("symbol")
    )
    return _with_random_prices(ticks_df, seed)


def generate_multi_symbol_bars(
    symbols: DataFrame, num_ticks: int, seed: int = 0
) -> DataFrame:
    """Generate one bar per `symbol` and tick from 0 to `num_ticks - 1`, sorted by tick.

    Only one row per block of ticks is shuffled; each task then expands its blocks into bars and sorts them.
    """
    _require_non_negative_count(num_ticks)
    block_size = num_ticks // MAX_BLOCKS_PER_SYMBOL + 1
    last_tick = F.lit(num_ticks - 1).cast("long")
    block_starts = F.when(
        last_tick >= 0, F.sequence(F.lit(0), last_tick, F.lit(block_size))
    )
    blocks = range_partition(
        symbols.select("symbol", F.explode(block_starts).alias("first")), ["first"]
    )
    block_ticks = F.sequence(
        "first", F.least(F.col("first") + (block_size - 1), last_tick)
    )
    return _with_random_prices(
        blocks.select(
            "symbol", F.explode(block_ticks).alias("tick")
        ).sortWithinPartitions("tick"),
        seed,
    )


def _require_non_negative_count(count: int) -> None:
    if count < 0:
        raise ValueError(f"cannot make {count} bars")


def _with_random_prices(ticks_df: DataFrame, seed: int) -> DataFrame:
    def generate_price(column: str) -> Column:
        level = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), "symbol", "tick", F.lit(column)),
            F.lit(PRICE_LEVELS),
        )
        return LOWEST_PRICE + (HIGHEST_PRICE - LOWEST_PRICE) * level / (
            PRICE_LEVELS - 1
        )

    prices = [generate_price(column).alias(column) for column in PRICE_COLUMNS]
    return ticks_df.select(
        "tick", *prices, F.lit(VOLUME).cast("long").alias("volume"), "symbol"
    )
