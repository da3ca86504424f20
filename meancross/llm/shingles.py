"""Word shingle sets for a block of texts, with MinHash signatures and exact Jaccard comparison."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from meancross.llm.hashing import GOLDEN, fingerprints, mix_hash64
from meancross.llm.texts import distinct_per_group, lengths_to_offsets, words

SIGNATURE_LENGTH = 128
MATRIX_CELLS = 1 << 21


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes, concatenated in `hashes`, with set sizes in `sizes`."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of `width` words. A shorter text yields one shingle, and a text with no words yields none."""
        tokens, text_indices = words(texts)
        word_hashes = fingerprints(tokens)
        word_counts = np.bincount(text_indices, minlength=len(texts))
        words_left = lengths_to_offsets(word_counts)[text_indices + 1] - np.arange(
            len(text_indices)
        )
        shingles = word_hashes.copy()
        for step in range(1, width):
            extended = mix_hash64(shingles[:-step]) + word_hashes[step:]
            np.copyto(shingles[:-step], extended, where=words_left[:-step] > step)
        is_complete = words_left >= np.minimum(word_counts, width)[text_indices]
        hashes, text_indices = distinct_per_group(
            shingles[is_complete], text_indices[is_complete]
        )
        return cls(hashes, np.bincount(text_indices, minlength=len(texts)))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(hashes.tobytes())
            for hashes in np.split(self.hashes, np.cumsum(self.sizes)[:-1])
        ]

    def signatures(self) -> np.ndarray:
        """Return a row of 16-bit MinHash values per set. The match rate of two rows estimates Jaccard similarity."""
        values = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = lengths_to_offsets(self.sizes)[:-1][non_empty]
        multipliers = (
            mix_hash64(
                np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN
            ).astype(np.uint32)
            | 1
        )
        minhashes = np.zeros((len(self.sizes), SIGNATURE_LENGTH), np.uint16)
        for i, multiplier in enumerate(multipliers):
            minhashes[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        return minhashes

    def similar_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all pairs of non-empty sets with Jaccard similarity of at least `threshold`."""
        overlap = self._intersection_sizes()
        union = self.sizes[:, None] + self.sizes - overlap
        return np.nonzero(
            np.triu(
                (overlap > 0)
                & (overlap * threshold.denominator >= union * threshold.numerator),
                1,
            )
        )

    def _intersection_sizes(self) -> np.ndarray:
        """Multiply the shared-shingle incidence matrix by its transpose, tile by tile, to get intersection sizes."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        set_indices = np.repeat(np.arange(n_sets, dtype=np.int32), self.sizes)[order]
        is_duplicate = np.zeros(len(hashes) + 1, bool)
        is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        set_indices = set_indices[is_shared]
        columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

        overlap = np.zeros((n_sets, n_sets), np.int64)
        tile_width = max(1, MATRIX_CELLS // n_sets)
        splits = np.flatnonzero(np.diff(columns // tile_width)) + 1
        for tile_rows, tile_columns in zip(
            np.split(set_indices, splits), np.split(columns % tile_width, splits)
        ):
            tile = np.zeros((n_sets, tile_columns.max(initial=0) + 1), np.float32)
            tile[tile_rows, tile_columns] = 1
            overlap += (tile @ tile.T).astype(np.int64)
        return overlap
