"""Logistic regression, trained across all symbols, that predicts whether the next close is higher."""

import datetime
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, lead_close
from meancross.scratch import materialize

FEATURES = ("trend", "stretch")
# Features are clipped so that a bad price cannot dominate the fit.
FEATURE_LIMIT = 0.2
HOLD_OUT_START = datetime.date(2023, 7, 1)
STEP_TOLERANCE = 1e-9
LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DirectionModel:
    """Logistic regression coefficients: an intercept and one weight per feature in `FEATURES`."""

    intercept: float
    weights: tuple[float, ...]

    def log_odds(self) -> Column:
        """Return the predicted log odds of a price rise, computed from the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in zip(FEATURES, self.weights)),
            F.lit(self.intercept),
        )

    def p_rise(self) -> Column:
        """Return the predicted probability of a price rise."""
        return _logistic(self.log_odds())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        columns = F.lit(self.intercept).alias("intercept"), F.lit(
            list(self.weights)
        ).alias("weights")
        spark.range(0, 1, 1, 1).select(*columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionModel":
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        return cls(row.intercept, tuple(row.weights))


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def direction_samples(signals: DataFrame) -> DataFrame:
    """Build features from daily signals. The `rose` label and `next_date` are null if there is no next close."""

    def clipped_relative_diff(value_col: str, base_col: str) -> Column:
        return F.greatest(
            F.lit(-FEATURE_LIMIT),
            F.least(F.lit(FEATURE_LIMIT), F.col(value_col) / F.col(base_col) - 1),
        )

    return signals.select(
        "symbol",
        "bar_date",
        clipped_relative_diff("ma_short", "ma_long").alias("trend"),
        clipped_relative_diff("close_price", "ma_short").alias("stretch"),
        (lead_close() > F.col("close_price")).alias("rose"),
        F.lead("bar_date").over(by_date()).alias("next_date"),
    )


def fit_direction(samples: DataFrame) -> DirectionModel | None:
    """Fit an L2-regularised logistic regression, or return None unless both classes are present.

    The objective is the summed log loss plus half the sum of squared weights. With so few coefficients, Newton's
    method converges to full precision in a few iterations, each a single aggregation over the samples.
    """
    n_positive, n_negative = samples.agg(
        F.count_if("rose"), F.count_if(~F.col("rose"))
    ).first()
    if not (n_positive and n_negative):
        return None
    coefs = np.array([np.log(n_positive / n_negative), *np.zeros(len(FEATURES))])
    current = _objective(samples, coefs)
    step = np.linalg.solve(current.hessian, current.gradient)
    while np.abs(step).max() > STEP_TOLERANCE:
        candidate = _objective(samples, coefs - step)
        if candidate.loss <= current.loss * (1 + LOSS_TOLERANCE):
            coefs, current = coefs - step, candidate
            step = np.linalg.solve(current.hessian, current.gradient)
        else:
            step /= 2
    return _model_from_coefficients(coefs - step)


def train_and_score(
    signals: DataFrame, model_path: str, hold_out_start: datetime.date = HOLD_OUT_START
) -> DataFrame:
    """Train on labels known before `hold_out_start`, save the model, and predict `p_rise` from that date on.

    If the training set lacks either class, no model is saved and the result is empty.
    """
    samples = materialize(direction_samples(signals))
    model = fit_direction(samples.filter(F.col("next_date") < hold_out_start))
    hold_out = samples.filter(F.col("bar_date") >= hold_out_start)
    if model is None:
        return hold_out.limit(0).select(
            "symbol", "bar_date", "rose", F.lit(None).cast("double").alias("p_rise")
        )
    model.save(samples.sparkSession, model_path)
    return hold_out.select("symbol", "bar_date", "rose", model.p_rise().alias("p_rise"))


def _model_from_coefficients(coefs: np.ndarray) -> DirectionModel:
    intercept, *weights = coefs.tolist()
    return DirectionModel(intercept, tuple(weights))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _objective(samples: DataFrame, coefs: np.ndarray) -> _Objective:
    log_odds = F.col("log_odds")
    p = F.col("p")
    label = F.col("rose").cast("double")
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    log_loss = (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - label * log_odds
    )
    error, curvature = p - label, p * (1 - p)
    loss, gradient, hessian = (
        samples.withColumn("log_odds", _model_from_coefficients(coefs).log_odds())
        .withColumn("p", _logistic(log_odds))
        .agg(
            F.sum(log_loss),
            F.array(*(F.sum(error * x) for x in inputs)),
            F.array(
                *(F.array(*(F.sum(curvature * x * y) for y in inputs)) for x in inputs)
            ),
        )
        .first()
    )
    l2_mask = np.array([0.0, *np.ones(len(FEATURES))])
    return _Objective(
        loss + l2_mask @ coefs**2 / 2,
        gradient + l2_mask * coefs,
        hessian + np.diag(l2_mask),
    )
