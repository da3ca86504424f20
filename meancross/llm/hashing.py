"""Vectorized 64-bit hashing and a compact hash table for NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

ABSENT = -1
LOW_64_BITS = (1 << 64) - 1
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values. Arrays and ints give the same results."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER & LOW_64_BITS
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER & LOW_64_BITS
    return values ^ (values >> 31)


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string. Each distinct string is hashed only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


class HashTable(NamedTuple):
    """A read-only map from unsigned 64-bit keys to non-negative integers, using linear probing over two flat arrays."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, slots_per_key: int = 2
    ) -> "HashTable":
        """Build a table from distinct `keys` and their `values`."""
        size = 1 << max(slots_per_key * len(keys) - 1, 1).bit_length()
        table = cls(np.zeros(size, np.uint64), np.full(size, ABSENT, np.int32))
        slots = table.home_slots(keys)
        while len(keys):
            is_empty = table.values[slots] == ABSENT
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (table.keys[slots] == keys)
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def home_slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the initial probe slot for each key."""
        return ((keys * GOLDEN) >> (65 - len(self.keys).bit_length())).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `ABSENT` if the key is missing."""
        slots = self.home_slots(keys)
        results = self.values[slots]
        pending = np.flatnonzero((results != ABSENT) & (self.keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self.keys) - 1)
            results[pending] = values = self.values[slots]
            is_collision = (values != ABSENT) & (self.keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return results
