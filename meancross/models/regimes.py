"""Hidden Markov model of falling, sideways and rising regimes, shared by all symbols.

Daily log returns are scaled by per-symbol volatility, so one model fits both low- and high-volatility
symbols. The regimes differ only in drift: with separate variances they would track volatility rather
than direction. Each Baum-Welch iteration smooths all histories in parallel and collects only the summed
sufficient statistics to the driver. A history has one return per day, so its length is bounded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meancross.analytics.daily import by_date, with_daily_signal
from meancross.functions.arrow import as_arrays
from meancross.scratch import materialize
from meancross.series import DEFAULT_LENGTHS, Lengths

REGIMES = ("falling", "sideways", "rising")
N_REGIMES = len(REGIMES)
# Ratio of the standard deviation to the median absolute deviation (MAD) of a normal distribution.
MAD_TO_STDDEV = 1.4826
# Scaled returns are clipped to this magnitude so that a bad price cannot trigger a regime change.
MAX_SCALED_RETURN = 4.0
MIN_DEVIATION = 0.05
MIN_GAIN_PER_RETURN = 1e-5
# Histories are padded to equal length and smoothed in vectorised blocks of at most this many values.
BLOCK_VALUES = 500_000


class RegimeModel(NamedTuple):
    """HMM parameters: per-regime drifts, the transition matrix and the shared standard deviation."""

    drifts: np.ndarray
    transitions: np.ndarray
    deviation: float


class _SmoothingResult(NamedTuple):
    """A block's concatenated returns, posterior probabilities, expected transition counts and log likelihood."""

    moves: np.ndarray
    chances: np.ndarray
    switches: np.ndarray
    log_likelihood: float


INITIAL_MODEL = RegimeModel(
    np.array([-0.25, 0.0, 0.25]), 0.01 + 0.97 * np.eye(N_REGIMES), 1.0
)


def label_regimes(closes: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Fit the model and label each daily close, except a symbol's first, with its most likely `regime`.

    `p_falling`, `p_sideways` and `p_rising` are posterior probabilities given the symbol's full history, so
    they use future data and are not forecasts. `confirmed` is true when `buy` matches the trend: true in a
    rising regime or false in a falling one. `buy` and `confirmed` are null during the signal's warm-up.
    """
    histories = materialize(_build_return_histories(closes, lengths))
    model = fit_regimes(histories)

    @F.arrow_udf("array<array<double>>")
    def compute_posteriors(returns: pa.Array) -> pa.Array:
        posteriors = np.concatenate(
            [block.chances for block in _smooth_all(model, returns)]
        )
        daily_posteriors = pa.ListArray.from_arrays(
            np.arange(len(posteriors) + 1) * N_REGIMES, posteriors.ravel()
        )
        return pa.ListArray.from_arrays(
            np.asarray(returns.offsets) - returns.offsets[0].as_py(), daily_posteriors
        )

    posteriors = F.col("chances")
    regime = F.element_at(
        F.lit(list(REGIMES)),
        F.array_position(posteriors, F.array_max(posteriors)).cast("int"),
    )
    return (
        histories.withColumn("chances", compute_posteriors("moves"))
        .select("symbol", F.inline(F.arrays_zip("days", "chances")))
        .select(
            "symbol",
            "days.*",
            regime.alias("regime"),
            *(
                posteriors[index].alias(f"p_{name}")
                for index, name in enumerate(REGIMES)
            ),
        )
        .withColumn(
            "confirmed",
            F.col("regime")
            == F.when(F.col("buy"), "rising").when(~F.col("buy"), "falling"),
        )
    )


def fit_regimes(histories: DataFrame) -> RegimeModel:
    """Fit the model to the arrays of scaled returns in `moves`, with regimes sorted by ascending drift.

    Iterates until the log likelihood converges. This is guaranteed because `MIN_DEVIATION` bounds the likelihood.
    """
    model, best_score = INITIAL_MODEL, -np.inf
    while True:
        stats = _expectation_step(histories, model)
        if len(stats) == 0:
            break
        (day_counts, sums, square_sums), trans_counts = stats[:-1].reshape(
            2, N_REGIMES, N_REGIMES
        )
        score = stats[-1] / day_counts.sum()
        if not score - best_score >= MIN_GAIN_PER_RETURN:
            break
        # The initial model adds a pseudocount of one day per regime, which keeps unobserved regimes well defined.
        drifts = (sums + INITIAL_MODEL.drifts) / (day_counts + 1)
        trans_counts = trans_counts + INITIAL_MODEL.transitions
        variance = (
            square_sums - 2 * drifts * sums + drifts**2 * day_counts
        ).sum() / day_counts.sum()
        stddev = np.sqrt(max(variance, MIN_DEVIATION**2))
        model = RegimeModel(
            drifts, trans_counts / trans_counts.sum(axis=1, keepdims=True), stddev
        )
        best_score = score
    order = model.drifts.argsort()
    return RegimeModel(
        model.drifts[order], model.transitions[np.ix_(order, order)], model.deviation
    )


def _build_return_histories(closes: DataFrame, lengths: Lengths) -> DataFrame:
    log_return = F.col("log_return")
    volatility = MAD_TO_STDDEV * F.percentile(
        F.when(log_return != 0, F.abs(log_return)), 0.5
    ).over(Window.partitionBy("symbol"))
    scaled_return = F.zeroifnull(log_return / volatility)
    day_struct = F.struct("bar_date", "log_return", "buy").alias("day")
    return (
        with_daily_signal(closes, lengths)
        .withColumn(
            "log_return",
            F.log("close_price") - F.log(F.lag("close_price").over(by_date())),
        )
        .filter(log_return.isNotNull())
        .withColumn(
            "move",
            F.greatest(
                F.lit(-MAX_SCALED_RETURN),
                F.least(F.lit(MAX_SCALED_RETURN), scaled_return),
            ),
        )
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct(day_struct, "move"))).alias("history")
        )
        .select(
            "symbol",
            F.col("history.day").alias("days"),
            F.col("history.move").alias("moves"),
        )
    )


def _expectation_step(histories: DataFrame, model: RegimeModel) -> np.ndarray:
    """Return the E-step's sufficient statistics as a flat array.

    The array holds the expected day counts, sums of returns and sums of squared returns per regime,
    followed by the expected transition counts and the log likelihood.
    """

    def compute_block_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _smooth_all(model, batch["moves"]):
                moments = np.vander(block.moves, 3, increasing=True).T @ block.chances
                stats = np.concatenate(
                    [moments.ravel(), block.switches.ravel(), [block.log_likelihood]]
                )
                yield pa.record_batch({"index": np.arange(len(stats)), "value": stats})

    stats = (
        histories.select("moves")
        .mapInArrow(compute_block_stats, "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    return np.array([value for _, value in sorted(stats.collect())])


def _smooth_all(model: RegimeModel, returns: pa.Array) -> Iterator[_SmoothingResult]:
    histories = list(as_arrays(returns))
    block_size = max(1, BLOCK_VALUES // max(map(len, histories)))
    for start in range(0, len(histories), block_size):
        yield _forward_backward(model, histories[start : start + block_size])


def _forward_backward(
    model: RegimeModel, histories: list[np.ndarray]
) -> _SmoothingResult:
    """Run the scaled forward-backward algorithm on arrays indexed by history, day and regime."""
    sizes = np.array([len(history) for history in histories])
    mask = np.arange(sizes.max()) < sizes[:, None]
    returns = np.concatenate(histories)
    log_density = -0.5 * (
        (returns[:, None] - model.drifts) / model.deviation
    ) ** 2 - np.log(model.deviation)
    log_max = log_density.max(axis=1, keepdims=True)
    emissions = np.ones((*mask.shape, N_REGIMES))
    emissions[mask] = np.exp(log_density - log_max)

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty((*mask.shape, 1))
    prior = np.full(N_REGIMES, 1 / N_REGIMES)
    for day in range(sizes.max()):
        joint = prior * emissions[:, day]
        scale[:, day] = joint.sum(axis=1, keepdims=True)
        forward[:, day] = joint / scale[:, day]
        prior = forward[:, day] @ model.transitions
    emissions /= scale
    for day in range(sizes.max() - 1, 0, -1):
        backward[:, day - 1] = (
            emissions[:, day] * backward[:, day]
        ) @ model.transitions.T

    has_next = mask[:, 1:]
    trans_counts = model.transitions * (
        forward[:, :-1][has_next].T @ (emissions * backward)[:, 1:][has_next]
    )
    return _SmoothingResult(
        returns,
        (forward * backward)[mask],
        trans_counts,
        np.log(scale[mask]).sum() + log_max.sum(),
    )
