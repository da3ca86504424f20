"""Tables updated incrementally from deliveries of new, late, duplicate and corrected daily bars.

Applying a delivery is atomic and idempotent, so an interrupted job can safely be rerun. Each delivery writes only its
incoming or changed rows, which are merged on read. Compaction runs as a separate job and merges them into a table that
any Parquet reader can open.
"""

import logging
from bisect import bisect_left
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import (
    by_date,
    get_daily_close_candidates,
    get_latest_daily_records,
    with_daily_signal,
)
from meancross.functions.times import is_epoch_seconds, quarter_index, utc_date
from meancross.operators.bars import drop_null_signals
from meancross.operators.keys import latest_per_key
from meancross.scratch import cached, materialize
from meancross.series import DEFAULT_LENGTHS, Lengths, require_positive
from meancross.sinks.batch_tables import AppendTable, UpsertTable
from meancross.sources.slices import slice_by_delivery

BAR_KEY = ("symbol", "epoch_s")
STORED_BAR_SCHEMA = (
    "symbol string, epoch_s long, seq long, delivery int, "
    "open_price double, high_price double, low_price double, close_price double, volume long"
)
STORED_SIGNAL_SCHEMA = (
    "symbol string, bar_date date, close_price double, seq long, ma_short double, ma_long double, buy boolean, "
    "revision int"
)
RETAINED_VERSIONS = 3
OLDEST_VERSION_MARKER = "_oldest-version-"
# Signals are partitioned into 64-day blocks so that a block's day bitmap fits in a single long.
BLOCK_BITS = 6

log = logging.getLogger(__name__)


class BarStore:
    """A versioned bar table keyed by symbol and time. The highest `seq` is current, regardless of delivery order.

    Each delivery defines a *version*: a snapshot of the latest bars from that and all lower-numbered deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Out-of-range timestamps share one partition so that bad data cannot inflate the partition count.
        partition_expr = F.when(
            is_epoch_seconds("epoch_s"), quarter_index(utc_date("epoch_s"))
        ).otherwise(0)
        self._bars = UpsertTable(
            spark, f"{path}/bars", STORED_BAR_SCHEMA, partition_expr, _deduplicate_bars
        )
        self._quarantine = AppendTable(spark, f"{path}/quarantine", STORED_BAR_SCHEMA)

    def apply(self, delivery_id: int, bars: DataFrame) -> None:
        """Upsert one delivery, quarantining rows with a null symbol or time."""
        has_key = F.col("symbol").isNotNull() & F.col("epoch_s").isNotNull()
        self._quarantine.append(delivery_id, bars.filter(~has_key))
        self._bars.upsert(delivery_id, bars.filter(has_key))

    def deliveries(self) -> list[int]:
        """Return the applied delivery IDs in ascending order."""
        return self._bars.change_ids()

    def versions(self) -> list[int]:
        """Return the retained versions in ascending order."""
        markers = self._bars.folder.names(f"{OLDEST_VERSION_MARKER}*")
        cutoffs = [int(name.removeprefix(OLDEST_VERSION_MARKER)) for name in markers]
        return [
            delivery_id
            for delivery_id in self.deliveries()
            if delivery_id >= max(cutoffs, default=delivery_id)
        ]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current bars, or the snapshot at the retained version `as_of`."""
        if as_of is None:
            return self._bars.read()
        if as_of not in self.versions():
            raise ValueError(f"the store does not hold version {as_of}")
        return _deduplicate_bars(self._bars.stored().filter(F.col("delivery") <= as_of))

    def held(self) -> DataFrame:
        """Return every bar in any retained version, with the `first_version` and `last_version` it appears in."""
        versions = self.versions()
        delivery_ids = self.deliveries()
        version_indices = [
            bisect_left(versions, delivery_id) for delivery_id in delivery_ids
        ]
        lookup_rows = [
            (d, versions[i], versions[i - 1] if i else None)
            for d, i in zip(delivery_ids, version_indices)
        ]
        lookup = self._bars.spark.createDataFrame(
            lookup_rows, "delivery int, first_version int, version_before int"
        )
        versioned_bars = self._bars.stored().join(materialize(lookup), "delivery")
        latest_per_version = latest_per_key(
            versioned_bars, (*BAR_KEY, "first_version"), "seq"
        )
        version_window = Window.partitionBy(*BAR_KEY).orderBy("first_version")
        last_version = F.lead("version_before", 1, max(versions, default=None)).over(
            version_window
        )
        return (
            latest_per_version.withColumn(
                "supersedes", F.col("seq") == F.max("seq").over(version_window)
            )
            .filter("supersedes")
            .select(
                *self._bars.schema.fieldNames(),
                "first_version",
                last_version.alias("last_version"),
            )
        )

    def compact(self, retain: int = RETAINED_VERSIONS) -> list[str]:
        """Atomically rewrite the store, keeping only the bars in the latest `retain` versions.

        Deletes the obsolete directories that this instance wrote and returns the paths of the rest. Those are no
        longer read, and their owner is responsible for deleting them.
        """
        require_positive(retain=retain)
        if retained := self.versions()[-retain:]:
            self._bars.folder.touch(f"{OLDEST_VERSION_MARKER}{retained[0]}")
            self._bars.compact(
                history=self.held().filter(F.col("last_version") < retained[-1])
            )
        return self._bars.leftovers()

    def rejected(self) -> DataFrame:
        """Read the quarantined rows."""
        return self._quarantine.read()


class SignalStore:
    """The daily row signal, maintained incrementally across deliveries.

    The `signals` table also stores the closes from each symbol's warm-up period. A much smaller bitmap index, `days`,
    records the days on which each symbol has a close, so that a delivery reads only the blocks it needs.
    """

    def __init__(
        self, spark: SparkSession, path: str, lengths: Lengths = DEFAULT_LENGTHS
    ):
        self._lengths = lengths
        self._block = F.shiftright(F.unix_date("bar_date"), BLOCK_BITS).alias("block")
        deduplicate = partial(
            latest_per_key, keys=("symbol", "bar_date"), order="revision"
        )
        self._closes = UpsertTable(
            spark, f"{path}/signals", STORED_SIGNAL_SCHEMA, self._block, deduplicate
        )
        self._days = UpsertTable(
            spark,
            f"{path}/days",
            "symbol string, block int, days long",
            F.lit(0),
            _merge_day_bitmaps,
        )

    def apply(self, delivery_id: int, bars: DataFrame) -> None:
        """Upsert one delivery's closes and recompute every signal whose long window includes one of them."""
        if self._closes.has_applied(delivery_id):
            return
        incoming = get_latest_daily_records(get_daily_close_candidates(bars))
        day_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.unix_date("bar_date") % (1 << BLOCK_BITS),
        )
        new_days = _merge_day_bitmaps(
            get_daily_close_candidates(bars).select(
                "symbol", self._block, day_bit.alias("days")
            )
        )
        self._days.upsert(delivery_id, new_days)
        with cached(self._blocks_reached(new_days)) as required_blocks:
            block_ids = {
                row.block
                for row in required_blocks.select("block").distinct().collect()
            }
            stored = self._closes.stored(block_ids).select(
                *incoming.columns, self._block
            )
            existing = stored.join(
                required_blocks, ["symbol", "block"], "left_semi"
            ).drop("block")
            combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
                existing.withColumn("is_new", F.lit(False))
            )
            closes = get_latest_daily_records(
                combined.repartition("symbol"), values=("close_price", "is_new")
            )
            is_affected = F.max("is_new").over(
                by_date().rowsBetween(1 - self._lengths.long, 0)
            )
            changes = (
                with_daily_signal(closes, self._lengths)
                .withColumn("affected", is_affected)
                .filter("affected")
            )
            self._closes.upsert(
                delivery_id,
                changes.withColumn("revision", F.lit(len(self.deliveries()))),
            )

    def deliveries(self) -> list[int]:
        """Return the applied delivery IDs in ascending order."""
        return self._closes.change_ids()

    def read(self) -> DataFrame:
        """Read the current signals."""
        return drop_null_signals(self._closes.read()).drop("seq", "revision")

    def compact(self) -> list[str]:
        """Rewrite the store without superseded rows, and return obsolete paths as `BarStore.compact` does."""
        for table in self._days, self._closes:
            table.compact()
        return self._days.leftovers() + self._closes.leftovers()

    def _blocks_reached(self, new_days: DataFrame) -> DataFrame:
        """Return each symbol's blocks within one long window (measured in closes) of a block with a new close."""
        bitmaps = (
            self._days.stored()
            .withColumn("touched", F.lit(False))
            .union(new_days.select("*", F.lit(True)))
        )
        agg_exprs = F.bit_count(F.bit_or("days")).alias("size"), F.max("touched").alias(
            "touched"
        )
        asc_window, desc_window = (
            Window.partitionBy("symbol").orderBy(order("block"))
            for order in (F.asc, F.desc)
        )
        start = F.col("end") - F.col("size")
        end = F.col("end")
        is_updated = F.col("touched")
        gap_to_prev_update = start - F.max(F.when(is_updated, end)).over(asc_window)
        gap_to_next_update = F.min(F.when(is_updated, start)).over(desc_window) - end
        return (
            bitmaps.repartition("symbol")
            .groupBy("symbol", "block")
            .agg(*agg_exprs)
            .withColumn("end", F.sum("size").over(asc_window))
            .withColumn(
                "closes_between", F.least(gap_to_prev_update, gap_to_next_update)
            )
            .filter(F.col("closes_between") < self._lengths.long - 1)
            .select("symbol", "block")
        )


def apply_deliveries(store: BarStore | SignalStore, bars: DataFrame) -> None:
    """Apply the deliveries in a daily bar table in ascending order, skipping those already applied to the store."""
    if applied_ids := store.deliveries():
        applied = bars.sparkSession.createDataFrame(
            [(delivery_id,) for delivery_id in applied_ids], "delivery int"
        )
        bars = bars.join(materialize(applied), "delivery", "left_anti")
    for delivery_id, delivery_bars in slice_by_delivery(bars).items():
        store.apply(delivery_id, delivery_bars)


def merge_bars(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Upsert pending deliveries from a daily bar table into the bar store, and return the current bars."""
    bar_store = BarStore(spark, store)
    apply_deliveries(bar_store, spark.read.parquet(source))
    return bar_store.read()


def refresh_signals(
    spark: SparkSession, source: str, store: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Apply pending deliveries from a daily bar table to the signal store, and return the current signals."""
    signal_store = SignalStore(spark, store, Lengths(short, long))
    apply_deliveries(signal_store, spark.read.parquet(source))
    return signal_store.read()


def compact_bars(
    spark: SparkSession, store: str, retain: int = RETAINED_VERSIONS
) -> DataFrame:
    """Compact a bar store to its latest `retain` versions, and log obsolete directories for manual cleanup."""
    bar_store = BarStore(spark, store)
    _require_deliveries(bar_store, store)
    _log_obsolete_paths(bar_store.compact(retain))
    return bar_store.held()


def compact_signals(spark: SparkSession, store: str) -> DataFrame:
    """Compact a signal store, and log obsolete directories for manual cleanup."""
    signal_store = SignalStore(spark, store)
    _require_deliveries(signal_store, store)
    _log_obsolete_paths(signal_store.compact())
    return signal_store.read()


def _require_deliveries(store: BarStore | SignalStore, path: str) -> None:
    if not store.deliveries():
        raise FileNotFoundError(f"no store at {path}")


def _log_obsolete_paths(paths: list[str]) -> None:
    for path in paths:
        log.info("No longer needed: %s", path)


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    return latest_per_key(bars, BAR_KEY, "seq")


def _merge_day_bitmaps(days: DataFrame) -> DataFrame:
    return days.groupBy("symbol", "block").agg(F.bit_or("days").alias("days"))
