"""Logistic context mixing (Mahoney, 2005), vectorized over arrays of events.

An *event* is a target byte and its preceding context, packed into an integer with the target in the lowest byte.
Each of the target's eight bits is predicted in three steps:

1. For each context order, compute log odds from the exact counts of zeros and ones.
2. Mix the log odds with a weighted sum. A gate selects the weights by bit position and context confidence.
3. Add a final correction from an adaptive map, indexed by the byte's preceding bits and the mixed log odds.
"""

from typing import NamedTuple

import numpy as np

from meancross.llm.logistic import logistic
from meancross.llm.texts import lengths_to_offsets

MAX_ORDER = 6
ORDER_SHIFT = 8 * (MAX_ORDER + 1)
PRIOR_COUNT = 0.1
HIGH_CONFIDENCE_COUNT = 16
# The adaptive map has a knot at every integer log-odds value up to this magnitude.
MAP_LOGIT_LIMIT = 12
MAP_KNOTS = 2 * MAP_LOGIT_LIMIT + 2
LEARNING_RATE = 0.05
BIT_POSITIONS = np.arange(8)


class Counters(NamedTuple):
    """Counts of the zeros and ones following each context and bit prefix, for each of the ascending context `orders`.

    `grams` is sorted, so n-grams sharing a prefix are contiguous and their count is a difference of cumulative `totals`.
    """

    orders: tuple[int, ...]
    grams: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, orders: tuple[int, ...], grams: np.ndarray, counts: np.ndarray
    ) -> "Counters":
        """Build counters from n-grams and their occurrence `counts`. `grams` may contain duplicates."""
        sort_idx = np.argsort(grams)
        starts = np.flatnonzero(np.diff(grams[sort_idx], prepend=-1))
        return cls(
            orders,
            grams[sort_idx[starts]],
            lengths_to_offsets(counts[sort_idx])[np.append(starts, len(grams))],
        )

    def bit_counts(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of the observed bit and of its opposite, for each order and each bit of each event."""
        grams = pack_ngrams(events, self.orders).reshape(-1, 1)
        bit_masks = 0x80 >> BIT_POSITIONS
        boundaries = np.hstack(
            [grams & -0x100, (grams | 0xFF) + 1, grams & -bit_masks | bit_masks]
        )
        low, high, *splits = self.totals[np.searchsorted(self.grams, boundaries)].T
        counts = np.empty((2, len(grams), len(BIT_POSITIONS)))
        for position, split in enumerate(splits):
            is_one = grams[:, 0] & bit_masks[position] > 0
            total = high - low
            low = np.where(is_one, split, low)
            high = np.where(is_one, high, split)
            counts[0, :, position], counts[1, :, position] = high - low, total - (
                high - low
            )
        return counts.reshape(2, len(self.orders), -1)


class _BitFeatures(NamedTuple):
    """The mixer inputs and observed `value` for each bit in a batch of events."""

    value: np.ndarray
    byte_so_far: np.ndarray
    log_odds: np.ndarray
    gate: np.ndarray


def pack_ngrams(events: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    """Pack one integer n-gram per order and event, holding the order, that many context bytes and the target byte."""
    return np.stack(
        [events & (1 << 8 * (order + 1)) - 1 | order << ORDER_SHIFT for order in orders]
    )


class Mixer:
    """Gated weights and an adaptive map over fixed counters. Both are views into the `parameters` array."""

    def __init__(self, counters: Counters, parameters: np.ndarray | None = None):
        self._orders = counters.orders
        self._counters = counters
        n_inputs = len(self._orders)
        n_weights = n_inputs * len(BIT_POSITIONS) * (n_inputs + 1) ** 2
        initial_parameters = np.append(
            np.full(n_weights, 1 / n_inputs), np.zeros(256 * MAP_KNOTS)
        )
        self.parameters = initial_parameters if parameters is None else parameters
        self._weights, self._map = (
            self.parameters[:n_weights].reshape(n_inputs, -1),
            self.parameters[n_weights:],
        )
        self._squared_gradients = np.ones(len(self.parameters))

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        bits = self._look_up(events, own_count=0)
        *_, refined = self._predict(bits)
        return np.logaddexp(0, np.where(bits.value, -refined, refined)).reshape(
            -1, 8
        ).sum(axis=1) / np.log(2)

    def learn(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Run one AdaGrad update on a mini-batch of training events, weighted by their occurrence `counts`.

        The counters already include these events, so leave-one-out counts are used. Otherwise a context that occurred
        once would appear to be a perfect predictor.
        """
        bits = self._look_up(events, own_count=1)
        sample_weights = np.repeat(counts, 8)
        mixed, knots, frac, refined = self._predict(bits)
        mixing_error, map_error = (
            (logistic(logits) - bits.value) * sample_weights
            for logits in (mixed, refined)
        )
        n_gates = self._weights.shape[1]
        size = len(self._map)
        weight_grads = [
            np.bincount(bits.gate, mixing_error * logits, n_gates)
            for logits in bits.log_odds
        ]
        map_grad = np.bincount(knots, map_error * (1 - frac), size) + np.bincount(
            knots + 1, map_error * frac, size
        )
        gradient = np.concatenate([*weight_grads, map_grad])
        self._squared_gradients += gradient**2
        self.parameters -= LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _look_up(self, events: np.ndarray, own_count: int) -> _BitFeatures:
        value, bit_prefix = _split_bits(events)
        n_same, n_opposite = self._counters.bit_counts(events)
        n_same -= own_count
        log_odds = np.log((n_same + PRIOR_COUNT) / (n_opposite + PRIOR_COUNT)) * (
            2 * value - 1
        )
        n_seen, n_confident = (
            (n_same + n_opposite >= cutoff).sum(axis=0)
            for cutoff in (1, HIGH_CONFIDENCE_COUNT)
        )
        gate = (n_seen * (len(self._orders) + 1) + n_confident) * 8 + np.tile(
            BIT_POSITIONS, len(events)
        )
        return _BitFeatures(value, bit_prefix, log_odds, gate)

    def _predict(
        self, bits: _BitFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed log odds, lower knot indices, interpolation fractions and refined log odds."""
        mixed = (self._weights[:, bits.gate] * bits.log_odds).sum(axis=0)
        frac, lower_knot = np.modf(
            np.clip(mixed, -MAP_LOGIT_LIMIT, MAP_LOGIT_LIMIT) + MAP_LOGIT_LIMIT
        )
        knots = bits.byte_so_far * MAP_KNOTS + lower_knot.astype(np.int64)
        return (
            mixed,
            knots,
            frac,
            mixed + self._map[knots] * (1 - frac) + self._map[knots + 1] * frac,
        )


def _split_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each target byte's bits, most significant first, and each bit's prefix with a leading sentinel 1."""
    prefixes = (events[:, None] & 0xFF | 0x100) >> 7 - BIT_POSITIONS
    return (prefixes & 1).ravel(), (prefixes >> 1).ravel()
