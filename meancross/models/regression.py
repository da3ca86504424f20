"""Per-symbol linear regression of the next daily return on the log ratio of the moving averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import lead_close

MIN_SAMPLES = 30
# Below this predictor standard deviation (e.g. for a stale quote), the slope would be fitted to rounding noise.
MIN_GAP_DEVIATION = 1e-6


def fit_next_return(signals: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Fit a least-squares regression of the next log return on `log(ma_short / ma_long)` for each symbol.

    The RMSE is computed directly from the residuals to preserve precision when the fit is nearly perfect.
    """
    symbol_window = Window.partitionBy("symbol")
    samples = signals.select(
        "symbol",
        F.log(F.col("ma_short") / F.col("ma_long")).alias("x"),
        F.log(lead_close() / F.col("close_price")).alias("y"),
    ).filter(F.col("y").isNotNull())
    fit_stats = {
        "n_samples": F.count("*"),
        "spread": F.stddev_pop("x"),
        "intercept": F.regr_intercept("y", "x"),
        "slope": F.regr_slope("y", "x"),
    }
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    return (
        samples.withColumns(
            {name: expr.over(symbol_window) for name, expr in fit_stats.items()}
        )
        .filter(
            (F.col("n_samples") >= min_samples) & (F.col("spread") > MIN_GAP_DEVIATION)
        )
        .groupBy("symbol")
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("n_samples", "intercept", "slope")
            ),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
