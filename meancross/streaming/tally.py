"""A built-in handler for `callback_job` that counts the signals it receives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.sinks.batch_tables import AppendTable

SIGNAL_COUNTS_SCHEMA = (
    "symbol string, n_signals long, n_buy long, first_seq long, last_seq long"
)


class SignalCounter:
    """Stores signal counts per batch and symbol in a table, so retried batches are not double-counted."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = AppendTable(spark, path, SIGNAL_COUNTS_SCHEMA)
        self.ended = False

    def receive(self, signals: DataFrame, batch_no: int) -> None:
        """Aggregate one batch of signals by symbol and store the counts."""
        counts_df = signals.groupBy("symbol").agg(
            F.count("*").alias("n_signals"),
            F.count_if("buy").alias("n_buy"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        self._batches.append(batch_no, counts_df)

    def end(self) -> None:
        """Mark the signal stream as ended."""
        self.ended = True

    def totals(self) -> DataFrame:
        """Return the signal count, buy count, and minimum and maximum `seq` for each symbol."""
        if not self.ended:
            raise RuntimeError("the stream has not ended, so the tally is incomplete")
        return (
            self._batches.read()
            .groupBy("symbol")
            .agg(
                F.sum("n_signals").alias("n_signals"),
                F.sum("n_buy").alias("n_buy"),
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
            )
        )
