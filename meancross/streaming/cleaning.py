"""Streaming jobs that remove duplicate and out-of-order bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.functions.times import time_bucket
from meancross.operators.disorder import with_lateness
from meancross.operators.keys import null_safe_join
from meancross.operators.positions import last_rows
from meancross.schemas import PRICE_COLUMNS, bar_columns
from meancross.scratch import cached
from meancross.series import BY_ARRIVAL, Series
from meancross.sinks.batch_tables import AppendTable, PartitionedTable
from meancross.sources.feeds import Feed
from meancross.streaming.job import (
    ARRIVED_IN,
    CarryoverState,
    Source,
    StreamJob,
    with_arrival_order,
    extend_schema,
)

# About seven weeks, in seconds.
DEDUP_PARTITION_SPAN = 1 << 22


def in_order_job(
    bars: Source, folder: str, arrival: Series = BY_ARRIVAL, time: str = "tick"
) -> StreamJob:
    """Append in-order bars to the `kept` table, and late bars (older than their series' latest) to `dropped`.

    Rows with a null event time are skipped. The result is the union of both tables, distinguished by `lateness`,
    which is 0 for in-order bars. The latest bar of each series is stored as state between batches.
    """
    feed = Feed.of(bars.transform(lambda df: df.filter(F.isnotnull(time))))
    schema = extend_schema(feed.schema, "lateness long")
    in_order_table = AppendTable(feed.spark, f"{folder}/kept", schema)
    late_table = AppendTable(feed.spark, f"{folder}/dropped", schema)
    state = CarryoverState(
        feed,
        folder,
        partial(
            last_rows, series=Series(arrival.keys, (time, *arrival.order)), count=1
        ),
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        lateness_df = with_lateness(
            state.advance(batch_df, batch_no), with_arrival_order(arrival), time
        )
        with cached(lateness_df.filter(F.col(ARRIVED_IN) == batch_no)) as new_df:
            in_order_table.append(batch_no, new_df.filter(F.col("lateness") == 0))
            late_table.append(batch_no, new_df.filter(F.col("lateness") > 0))

    return StreamJob(
        feed,
        folder,
        process_batch,
        lambda: in_order_table.read().unionByName(late_table.read()),
    )


def first_seen_job(
    bars: Source,
    folder: str,
    time: str = "epoch_s",
    part_span: int = DEDUP_PARTITION_SPAN,
) -> StreamJob:
    """Deduplicate bars into the `bars` table, keeping the `seq` of each bar's first occurrence.

    Rows are duplicates only if all seven columns match, so restatements are retained. Rows with a null event time
    are skipped. The output table also serves as deduplication state: it is partitioned into time buckets of width
    `part_span`, and each batch is anti-joined against only the matching partitions of earlier batches.
    """
    dedup_keys = bar_columns(time)
    feed = Feed.of(
        bars.transform(
            lambda df: df.filter(F.isnotnull(time)).select("seq", *dedup_keys)
        )
    )
    bars_table = PartitionedTable(
        feed.spark, f"{folder}/bars", feed.schema, time_bucket(time, part_span)
    )
    # Grouping normalizes -0.0 to 0.0, so take prices from the first row instead of the grouping key.
    first_prices = [
        F.min_by(name, "seq").alias(f"first_{name}") for name in PRICE_COLUMNS
    ]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        deduped_df = batch_df.groupBy(*dedup_keys).agg(
            F.min("seq").alias("seq"), *first_prices
        )
        existing_df = bars_table.read_parts(
            bars_table.parts_of(batch_df), lambda number: number < batch_no
        )
        new_df = null_safe_join(
            deduped_df, existing_df.drop("seq"), dedup_keys, "left_anti"
        )
        bars_table.append(
            batch_no,
            new_df.withColumns(
                {name: F.col(f"first_{name}") for name in PRICE_COLUMNS}
            ),
        )

    return StreamJob(feed, folder, process_batch, bars_table.read)
