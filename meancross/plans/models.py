"""Queries that fit a model to the daily closes."""

from pyspark.sql import DataFrame, SparkSession

from meancross.analytics.daily import get_daily_closes, daily_signals
from meancross.models.clusters import signal_behaviour, with_clusters
from meancross.models.direction import train_and_score
from meancross.models.regimes import label_regimes
from meancross.models.regression import fit_next_return
from meancross.plans import sql_parts as sql
from meancross.scratch import scratch_path
from meancross.sources.tables import read_table


def next_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next daily log return on the log ratio of its short and long moving averages."""
    return fit_next_return(daily_signals(read_table(spark, data_dir, "daily_bars")))


NEXT_RETURN_REGRESSION_SQL = f"""
WITH samples AS (
    SELECT symbol, ln(ma_short / ma_long) AS x,
           ln(lead(close_price) OVER ({sql.PER_SYMBOL_BY_DATE}) / close_price) AS y
    FROM {sql.DAILY_SIGNALS} QUALIFY y IS NOT NULL),
fits AS (
    SELECT symbol, count(*) AS n_samples, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM samples GROUP BY symbol HAVING count(*) >= 30 AND stddev_pop(x) > 1e-6)
SELECT symbol, n_samples, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM samples JOIN fits USING (symbol) GROUP BY ALL"""


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on days before July 2023, then predict the probability of a rise for the rest."""
    return train_and_score(
        daily_signals(read_table(spark, data_dir, "daily_bars")),
        scratch_path(spark, "model"),
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by buy and crossover frequency to separate trending from choppy symbols."""
    return with_clusters(
        signal_behaviour(daily_signals(read_table(spark, data_dir, "daily_bars")))
    )


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's days as falling, sideways or rising, and flag whether the regime confirms the signal."""
    return label_regimes(get_daily_closes(read_table(spark, data_dir, "daily_bars")))
