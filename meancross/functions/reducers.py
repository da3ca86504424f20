"""Built-in NumPy reducers for the operators in `meancross.operators.user_functions`."""

from collections.abc import Iterator, Mapping

import numpy as np

EXTREME_BARS_SCHEMA = (
    "kind string, end_seq long, seq long, tick long, close_price double"
)


def recency_weighted_mean(windows: np.ndarray) -> np.ndarray:
    """Return each window's linearly weighted mean, with weights 1, 2, ... from oldest to newest."""
    return np.average(windows, axis=1, weights=np.arange(1, windows.shape[1] + 1))


def median(windows: np.ndarray) -> np.ndarray:
    """Return the median of each window."""
    return np.median(windows, axis=1)


def deepest_fall(windows: np.ndarray) -> np.ndarray:
    """Return each window's maximum drawdown in absolute terms, or 0 if its values never decrease."""
    return (np.maximum.accumulate(windows, axis=1) - windows).max(axis=1)


def extreme_bars(window: Mapping[str, np.ndarray]) -> Iterator[tuple]:
    """Yield the window's bars with the lowest and highest close, choosing the earliest on ties."""
    seq = window["seq"]
    tick = window["tick"]
    close = window["close_price"]
    for kind, index in (("low", close.argmin()), ("high", close.argmax())):
        yield kind, seq[-1], seq[index], tick[index], close[index]


def trimmed_mean(times: np.ndarray, closes: np.ndarray, window_end: int) -> float:
    """Return the mean close, trimming the lowest and highest 10% for robustness to outliers."""
    trim_count = len(closes) // 10
    trimmed = np.sort(closes)[trim_count : len(closes) - trim_count]
    return trimmed.sum() / len(trimmed)


def median_close(
    times: np.ndarray, closes: np.ndarray, window_end: int, within_s: float = np.inf
) -> float | None:
    """Return the median of the closes less than `within_s` seconds before `window_end`, or None if there are none."""
    recent = np.sort(closes[window_end - times < within_s])
    return (
        (recent[(len(recent) - 1) // 2] + recent[len(recent) // 2]) / 2
        if len(recent)
        else None
    )
