"""Flat lookup tables for a SentencePiece BPE vocabulary, and the priority queue that applies its merges."""

import heapq
import sys
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from meancross.llm.hashing import ABSENT, GOLDEN, HashTable, mix_hash64
from meancross.llm.texts import CodePoints, lengths_to_offsets

SPACE_MARK = "▁"
# Detects unsupported models: one that normalises text or is not BPE encodes this differently from the merge queue.
PROBE_TEXT = "  Unmistakably ｆull-width,\tand  internationalised\n12345 \U0001f9ee "
# The first code points that take two, three and four bytes in UTF-8.
UTF8_STEPS = (0x80, 0x800, 0x10000)
# Queue entries pack rank (high bits) and position (low bits), so the minimum is the best-ranked, leftmost merge.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_MERGE = 1 << 62
# With fewer unfinished words than this, a vectorised step costs more than one heap pop per word.
MIN_WORDS_PER_STEP = 32
# The queue uses about 100 bytes per character, so long texts are split between words into chunks of about this size.
AGENDA_CHARACTERS = 1 << 17


class PieceModel(NamedTuple):
    """Lookup tables for encoding and decoding with a SentencePiece vocabulary."""

    surfaces: pa.Array
    character_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merges: dict[int, int]
    merge_table: tuple[np.ndarray, np.ndarray]
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and no text normalisation. Raise ValueError for any other model."""
        processor = SentencePieceProcessor(model_file=path)
        vocab_size = len(processor)
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(vocab_size)
            if not any(check(i) for check in reserved_checks)
        ]
        ids = {processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}

        surfaces = {i: piece.encode() for piece, i in ids.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        character_ids = np.full(sys.maxunicode + 1, processor.unk_id(), np.int32)
        char_pieces = [piece for piece in ids if len(piece) == 1]
        character_ids[[ord(piece) for piece in char_pieces]] = [
            ids[piece] for piece in char_pieces
        ]
        merges = {
            ids[piece[:split]] * vocab_size + ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        table = HashTable.of(
            np.array(list(merges), np.uint64),
            np.array(list(merges.values())),
            slots_per_key=8,
        )
        ranks = (
            np.unique(
                [-processor.get_score(i) for i in range(vocab_size)],
                return_inverse=True,
            )[1]
            << POSITION_BITS
        )
        surface_list = pa.array([surfaces.get(i, b"") for i in range(vocab_size)])
        # Append a sentinel so that ranks[ABSENT] is NO_MERGE.
        ranks = np.append(ranks, NO_MERGE)
        model = cls(
            surface_list,
            character_ids,
            byte_ids,
            processor.unk_id(),
            merges,
            tuple(table),
            ranks,
        )

        probe_ids = model.encode(
            pa.array([PROBE_TEXT]), np.zeros(1, np.uint64), dropout=0
        )[0].as_py()
        spans_words = any(" " in piece.lstrip(" ") for piece in ids)
        if (
            spans_words
            or processor.unk_id() in byte_ids
            or probe_ids != processor.encode(PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves texts as they are"
            )
        return model

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids. The text's uint64 key determines which merges are dropped."""
        characters = CodePoints(
            pa.array(
                [f" {text}" if text else "" for text in texts.to_pylist()],
                pa.large_string(),
            )
        )
        symbols = self._merged(characters, keys, dropout)
        positions = np.flatnonzero(symbols != ABSENT)
        ids = symbols[positions]

        is_unknown = ids == self.unknown_id
        fallback_codes = characters.codes[positions[is_unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] += np.searchsorted(UTF8_STEPS, fallback_codes, side="right")
        ids = np.repeat(ids, widths)
        utf8 = np.frombuffer(
            fallback_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown_id] = self.byte_ids[utf8]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(positions, characters.bounds)],
            ids,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(ABSENT).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in joined],
            pa.string(),
        )

    def _merged(
        self, characters: CodePoints, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Apply the merges and return the id of the piece starting at each character, or `ABSENT` if none does."""
        codes = characters.codes
        starts_word = characters.text_starts()
        starts_word[1:] |= (codes[1:] == ord(" ")) & (codes[:-1] != ord(" "))
        position_keys = np.repeat(
            keys - characters.bounds[:-1].astype(np.uint64), np.diff(characters.bounds)
        )
        position_keys += np.arange(len(codes), dtype=np.uint64)

        starts = np.flatnonzero(starts_word)
        symbols = np.empty(len(codes), np.int32)
        for chunk in starmap(
            slice,
            pairwise(
                [
                    *starts[np.diff(starts // AGENDA_CHARACTERS, prepend=-1) > 0],
                    len(codes),
                ]
            ),
        ):
            symbols[chunk] = _MergeQueue(
                self,
                codes[chunk],
                starts_word[chunk],
                position_keys[chunk] * GOLDEN,
                dropout,
            ).run()
        return symbols


class _MergeQueue:
    """A priority queue of candidate merges over a linked list of the symbols in a chunk of words.

    Merges never cross word boundaries, so each word has an independent queue and one vectorised step pops the best
    candidate of every word. The last few unfinished words fall back to a heap, which avoids quadratic time on very
    long words. Whether a candidate is dropped depends only on its text's key, its position in that text and the
    merged piece, so dropout is independent of processing order.
    """

    def __init__(
        self,
        model: PieceModel,
        codes: np.ndarray,
        starts_word: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._table = HashTable(*model.merge_table)
        self._size = len(model.surfaces)
        self._place_keys = position_keys
        self._skip_below = round(dropout * 2**32)
        # A sentinel symbol, which starts a word and never merges, terminates the list at both ends.
        self._symbols = np.append(model.character_ids[codes], model.unknown_id).astype(
            np.int64
        )
        self._starts_word = np.append(starts_word, True)
        positions = np.arange(len(codes) + 1)
        self._next = positions + 1
        self._previous = positions - 1
        self._made = np.full(len(positions), ABSENT)
        self._entries = np.full(len(positions), NO_MERGE)
        self._offer(positions[:-1], positions[1:])

    def run(self) -> np.ndarray:
        """Drain the queue and return the id of the piece starting at each character, or `ABSENT` if none does."""
        word_starts = np.flatnonzero(self._starts_word)
        while len(word_starts) >= MIN_WORDS_PER_STEP:
            best_entries = np.minimum.reduceat(self._entries, word_starts)
            unfinished = np.flatnonzero(best_entries < NO_MERGE)
            word_starts = word_starts[unfinished]
            left = best_entries[unfinished] & POSITION_MASK
            self._entries[left] = NO_MERGE
            left = left[
                self._is_taken(self._place_keys[left], self._made[left].view(np.uint64))
            ]
            successor = self._merge(left)
            self._offer(self._previous[left], left)
            self._offer(left, successor)
        self._drain_heap()
        return self._symbols[:-1]

    def _drain_heap(self) -> None:
        heap = np.sort(self._entries[self._entries < NO_MERGE]).tolist()
        while heap:
            entry = heapq.heappop(heap)
            left = entry & POSITION_MASK
            if entry != self._entries[left] or not self._is_taken(
                self._place_keys.item(left), self._made.item(left)
            ):
                continue
            successor = int(self._merge(left))
            for first, second in (self._previous.item(left), left), (left, successor):
                pair = self._symbols.item(first) * self._size + self._symbols.item(
                    second
                )
                self._made[first] = merged_id = (
                    ABSENT
                    if self._starts_word[second]
                    else self._model.merges.get(pair, ABSENT)
                )
                self._entries[first] = new_entry = (
                    self._model.ranks.item(merged_id) | first & POSITION_MASK
                )
                if merged_id != ABSENT:
                    heapq.heappush(heap, new_entry)

    def _is_taken(
        self, position_key: np.ndarray | int, piece_id: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix_hash64(position_key ^ piece_id) >> 32 >= self._skip_below

    def _merge(self, left: np.ndarray | int) -> np.ndarray | int:
        """Merge the symbols at `left` with their right neighbours and return the new right neighbours' positions."""
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left], self._symbols[right], self._entries[right] = (
            self._made[left],
            ABSENT,
            NO_MERGE,
        )
        self._next[left], self._previous[successor] = successor, left
        return successor

    def _offer(self, left: np.ndarray, right: np.ndarray) -> None:
        merged_ids = self._table.get(
            (self._symbols[left] * self._size + self._symbols[right]).view(np.uint64)
        )
        self._made[left] = merged_ids = np.where(
            self._starts_word[right], ABSENT, merged_ids
        ).astype(np.int64)
        self._entries[left] = self._model.ranks[merged_ids] | left & POSITION_MASK
