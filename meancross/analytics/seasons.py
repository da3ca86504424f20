"""Year-over-year comparison of each symbol's bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.functions.times import utc_date
from meancross.operators.positions import number_rows, zip_by_row_number
from meancross.operators.segments import ROW_NO
from meancross.series import Series


def year_on_year(bars: DataFrame) -> DataFrame:
    """Join each symbol's k-th bar of a UTC year to its k-th bar of the prior year, by row number rather than date."""
    yearly_series = Series(("symbol", "bar_year"), ("epoch_s", "seq"))
    bars_with_year = bars.select(
        "symbol",
        F.year(utc_date("epoch_s")).alias("bar_year"),
        "seq",
        "epoch_s",
        "close_price",
    )
    current_year = number_rows(bars_with_year, yearly_series)
    prior_year = current_year.withColumn("bar_year", F.col("bar_year") + 1)
    return zip_by_row_number(current_year, prior_year, yearly_series.keys).select(
        "left.seq",
        *yearly_series.keys,
        F.col(ROW_NO).alias("item_no"),
        "left.epoch_s",
        "left.close_price",
        F.col("right.seq").alias("prior_seq"),
        F.col("right.epoch_s").alias("prior_epoch_s"),
        F.col("right.close_price").alias("prior_close"),
    )
