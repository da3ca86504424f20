"""Count byte-level BPE tokens with a two-tier map-side lookup.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, so their token counts add up
to that of the text. The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall
back to a cache in each Python worker, and only cache misses are encoded. Pre-tokens are never shuffled.

Both tiers are purely optimisations: their contents do not affect the counts.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meancross.llm.frames import text_or_empty, with_arrow_columns
from meancross.llm.hashing import ABSENT, HashTable, fingerprints
from meancross.llm.texts import CodePoints, TextParts, blocks

SAMPLE_DOCS = 5_000
TABLE_ENTRIES = 1 << 18
CACHE_ENTRIES = 1 << 19
MAX_TABLE_KEY_LENGTH = 64
MISSES_PER_CALL = 2_048

LETTER, NUMBER, OTHER, SPACE, UNSEEN = range(5)
# One probe per non-whitespace class. A character belongs to the class whose probe it forms a single pre-token with.
CLASS_PROBES = {LETTER: "a", NUMBER: "1", OTHER: "!"}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    sample_docs: int = SAMPLE_DOCS,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, using the byte-level BPE in a tokenizers JSON file.

    No tokens are inserted, padding and truncation are disabled, and a special token in the text counts as one.
    Null or empty text has zero tokens. Rows are counted independently, including duplicates, and empty input
    returns no rows. The file is read once and broadcast along with a lookup table of the `table_entries` most
    frequent pre-tokens in a random sample of about `sample_docs` documents.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    length_table = _build_token_length_table(
        docs.select(text_or_empty(text)), definition, sample_docs, table_entries
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": tuple(length_table)}
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        # Workers reuse the broadcast value across tasks, so a cache stored in it is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"], cache_entries)
        return [state["encoder"].count(texts, HashTable(*state["table"]))]

    return with_arrow_columns(docs, [text], "n_tokens long", count_batch)


def _read_tokenizer_definition(path: str) -> str:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_contextual_tokens = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_contextual_tokens
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that takes texts as they are"
        )
    return json.dumps(config | {"truncation": None, "padding": None})


def _build_token_length_table(
    texts: DataFrame, definition: str, sample_docs: int, max_entries: int
) -> HashTable:
    def encode_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, frequencies = _Encoder(definition, cache_entries=0), Counter()
        for block in blocks(batches, 0):
            pre_tokens = encoder.cut(block.column(0))[0].strings
            counts = pre_tokens.filter(
                pc.less_equal(pc.binary_length(pre_tokens), MAX_TABLE_KEY_LENGTH)
            ).value_counts()
            frequencies.update(
                dict(
                    zip(
                        counts.field("values").to_pylist(),
                        counts.field("counts").to_pylist(),
                    )
                )
            )
            if len(frequencies) > 2 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(max_entries)))
        frequent = pa.array(
            [pre_token for pre_token, _ in frequencies.most_common(max_entries)],
            pa.string(),
        )
        yield pa.record_batch(
            {
                "key": fingerprints(frequent).view(np.int64),
                "length": encoder.lengths(frequent),
            }
        )

    sample_df = texts.sample(
        fraction=min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    )
    entries = (
        sample_df.repartition(1)
        .mapInArrow(encode_frequent_pre_tokens, "key long, length long")
        .toArrow()
    )
    return HashTable.of(
        entries["key"].to_numpy().view(np.uint64), entries["length"].to_numpy()
    )


class _Encoder:
    """Per-worker tokenizer that caches character classes and the token count of each pre-token."""

    def __init__(self, definition: str, cache_entries: int):
        self._tokenizer = Tokenizer.from_str(definition)
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._classes = np.full(sys.maxunicode + 1, UNSEEN, np.int8)
        self._cache: dict[int, int] = {}
        self._cache_entries = cache_entries

    def count(self, texts: pa.Array, length_table: HashTable) -> np.ndarray:
        """Return the number of tokens in each text."""
        (pre_tokens, row_ids), n_special = self.cut(texts)
        encoded = pre_tokens.dictionary_encode()
        keys = fingerprints(encoded.dictionary)
        lengths = length_table.get(keys)

        table_misses = np.flatnonzero(lengths == ABSENT)
        lengths[table_misses] = [
            self._cache.get(key, ABSENT) for key in keys[table_misses].tolist()
        ]
        cache_misses = table_misses[lengths[table_misses] == ABSENT]
        lengths[cache_misses] = self.lengths(encoded.dictionary.take(cache_misses))
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
        self._cache.update(
            zip(keys[cache_misses].tolist(), lengths[cache_misses].tolist())
        )
        return n_special + np.bincount(
            row_ids, lengths[encoded.indices.to_numpy()], len(texts)
        ).astype(np.int64)

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Run the tokenizer on the pre-tokens and return the token count of each."""
        lengths = np.zeros(len(pre_tokens), np.int64)
        for start in range(0, len(pre_tokens), MISSES_PER_CALL):
            batch = (
                pre_tokens.slice(start, MISSES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return lengths

    def cut(self, texts: pa.Array) -> tuple[TextParts, np.ndarray]:
        """Split the texts into pre-tokens and count the special tokens in each text.

        A pre-token is a run of characters of one class, plus its leading space. Letters stay attached to a
        preceding apostrophe so that the tokenizer can apply its own contraction rules.
        """
        segments = pc.split_pattern_regex(texts.fill_null(""), self._specials)
        characters = CodePoints(segments.flatten())
        codes = characters.codes
        classes = self._classify(characters.codes)
        is_start = characters.text_starts()
        is_last_space = (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_start[1:]
        joins_next = is_last_space & (codes[:-1] == ord(" ")) | (
            codes[:-1] == ord("'")
        ) & (classes[1:] == LETTER)
        is_start[1:] |= (classes[1:] != classes[:-1]) & ~joins_next
        is_start[:-1] |= is_last_space
        pre_tokens, segment_ids = characters.cut(np.flatnonzero(is_start))
        n_special = pc.list_value_length(segments).to_numpy() - 1
        return (
            TextParts(
                pre_tokens, pc.list_parent_indices(segments).to_numpy()[segment_ids]
            ),
            n_special,
        )

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes[self._classes[codes] == UNSEEN]).tolist():
            matches = (
                class_id
                for class_id, probe in CLASS_PROBES.items()
                if len(pre_tokenize(probe + chr(code))) == 1
            )
            self._classes[code] = next(matches, SPACE)
        return self._classes[codes]
