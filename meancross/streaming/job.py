"""Shared lifecycle and state management for streaming jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meancross.folders import Folder
from meancross.operators.keys import null_safe_join
from meancross.series import Series
from meancross.sinks.batch_tables import AppendTable, SnapshotTable
from meancross.sources.feeds import Feed

ARRIVED_IN = "arrived_in"
# ENDING_MARKER makes the job reject further input; ENDED_MARKER indicates that its final results are written.
ENDING_MARKER, ENDED_MARKER = "_ENDING", "_ENDED"

BatchHandler = Callable[[DataFrame, int], None]
Source = DataFrame | Feed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a feed, a micro-batch handler and a job directory.

    The directory contains the checkpoint and the job's tables. Recreating the job with the same directory
    resumes it with exactly-once semantics, wherever the previous run stopped. `on_idle` is called once a run
    has processed all available input, and `on_end` when the caller signals the end of input.
    """

    feed: Feed
    folder: str
    on_batch: BatchHandler
    result: Callable[[], DataFrame]
    on_end: Callable[[], None] | None = None
    on_idle: Callable[[], None] | None = None

    def start(self, trigger_interval: str = "10 seconds") -> StreamingQuery:
        """Start and return a query that polls for input every `trigger_interval` until stopped."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the current result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if self.on_idle is not None:
            self.on_idle()
        return self.result()

    def run(self, trigger_interval: str = "", end_input: bool = False) -> DataFrame:
        """Run until stopped if `trigger_interval` is set, otherwise catch up. Finalize the job if `end_input`."""
        if trigger_interval:
            self.start(trigger_interval).awaitTermination()
        if end_input:
            return self.run_to_end()
        return self.result() if trigger_interval else self.catch_up()

    def run_to_end(self) -> DataFrame:
        """Process the remaining input, finalize the job, and return the final result.

        Completion is recorded once, with a log message and an `_ENDED` marker file. Further input is rejected.
        """
        self.catch_up()
        folder = Folder(self.feed.spark, self.folder)
        if not folder.holds(ENDED_MARKER):
            folder.touch(ENDING_MARKER)
            if self.on_end is not None:
                self.on_end()
            folder.touch(ENDED_MARKER)
            log.info(
                "The input of %s has ended, and all its results are written",
                self.folder,
            )
        return self.result()

    def _writer(self) -> DataStreamWriter:
        writer = self.feed.arrivals.writeStream.foreachBatch(self._take_in)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def _take_in(self, source_df: DataFrame, batch_no: int) -> None:
        if Folder(self.feed.spark, self.folder).holds(ENDING_MARKER):
            raise RuntimeError(
                f"the job in {self.folder} was told that its input had ended"
            )
        with self.feed.open(source_df, batch_no) as batch_df:
            self.on_batch(batch_df, batch_no)


def create_append_job(source: Source, folder: str, table_name: str) -> StreamJob:
    """Create a job that appends each micro-batch to `table_name` in `folder`."""
    feed = Feed.of(source)
    table = AppendTable(feed.spark, f"{folder}/{table_name}", feed.schema)
    return StreamJob(
        feed,
        folder,
        lambda batch_df, batch_no: table.append(batch_no, batch_df),
        table.read,
    )


class CarryoverState:
    """Rows retained between micro-batches, stored in a table instead of Spark's keyed state store.

    Keyed state routes all of a key's rows in a batch to one task. Unioning state rows with new rows instead lets
    jobs use the batch operators, which parallelize a hot key or an unkeyed stream across tasks.
    `select_state` selects the rows that the next batch needs from that union.
    """

    def __init__(
        self, feed: Feed, folder: str, select_state: Callable[[DataFrame], DataFrame]
    ):
        self.table = SnapshotTable(
            feed.spark,
            f"{folder}/carried",
            extend_schema(feed.schema, f"{ARRIVED_IN} long"),
        )
        self._keep = select_state

    def advance(
        self, batch_df: DataFrame, batch_no: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Save the next state and return the batch plus prior state rows matching on `keys`, with `arrived_in`."""
        state_df = self.table.read(before=batch_no)
        new_df = batch_df.withColumn(ARRIVED_IN, F.lit(batch_no).cast("long"))
        self.table.replace(batch_no, self._keep(state_df.unionByName(new_df)))
        if keys:
            state_df = null_safe_join(
                state_df, batch_df.select(*keys).distinct(), keys, "left_semi"
            )
        return state_df.unionByName(new_df)


def with_arrival_order(series: Series) -> Series:
    """Return the series ordered by arrival batch, then by its existing sort columns."""
    return Series(series.keys, (ARRIVED_IN, *series.order))


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return `schema` with additional columns parsed from a DDL string."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])
