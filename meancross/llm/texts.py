"""Cutting a block of texts into words or characters inside a task, without a Python loop over either."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SIZE = 1 << 20


class TextParts(NamedTuple):
    """The parts of several texts, in order, and for each the number of the text that it comes from."""

    strings: pa.Array
    owners: np.ndarray


def blocks(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about `size` bytes, or list items, of one column.

    A task's working memory then depends on its longest text, and not on how many long texts a batch holds.
    """
    for batch in batches:
        values = batch.column(column)
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        filled = (
            np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        starts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_into_lists(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """`count` lists, of the values with each of the ascending `owners`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=count)), values
    )


def distinct_per_group(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each of the ascending `owners`, sorted, and their owners."""
    values = values.copy()
    first = np.diff(owners, prepend=-1) != 0
    for own in np.split(values, np.flatnonzero(first)):
        own.sort()
    first[1:] |= values[1:] != values[:-1]
    return values[first], owners[first]


def words(texts: pa.Array) -> TextParts:
    """The runs of anything but ASCII white space, with A-Z in lower case. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    strings = lists.flatten()
    filled = pc.greater(pc.binary_length(strings), 0)
    return TextParts(
        strings.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()
    )


class CodePoints:
    """The code points of several texts, end to end in `codes`; text i is `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        self._joined = "".join(strings)
        self.codes = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32)
        self.bounds = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )

    def text_starts(self) -> np.ndarray:
        """For each character, whether it is the first of its text."""
        first = np.zeros(len(self.codes) + 1, bool)
        first[self.bounds] = True
        return first[:-1]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each of the ascending positions lies in."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(positions, self.bounds)),
        )

    def cut(self, starts: np.ndarray) -> TextParts:
        """The strings that begin at ascending positions, which must include the start of every text."""
        utf8 = self._joined.encode()
        lead_bytes = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(lead_bytes[starts], len(utf8))
        strings = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(utf8)
        )
        return TextParts(strings, self.owners(starts))
