"""A smoothed word-unigram model, used as a baseline for the scores of more complex models.

The vocabulary is a DataFrame of arbitrary size. A bounded number of its most frequent words are broadcast and
scored map-side. Only the remaining words are joined, which avoids skew from frequent join keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import (
    filter_most_frequent,
    text_or_empty,
    unique_column_name,
    with_arrow_columns,
)
from meancross.llm.texts import group_into_lists, blocks, words
from meancross.scratch import materialize

SMOOTHING = 0.5
BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORD_LENGTH = 64
BYTES_PER_BLOCK = 1 << 22


@dataclass(frozen=True)
class UnigramModel:
    """A materialized `vocabulary` (word, n) with counts of end-of-text tokens, all tokens and distinct tokens."""

    vocabulary: DataFrame
    ends: int
    tokens: int
    distinct: int


def fit_unigrams(docs: DataFrame, text: str = "text") -> UnigramModel:
    """Count all ASCII-lowercased words, plus one end-of-text token per document. Null text is treated as empty."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 0, BYTES_PER_BLOCK):
            yield pa.record_batch(
                words(block.column(0)).strings.value_counts().flatten(),
                names=["word", "n"],
            )

    partial_counts = docs.select(text_or_empty(text)).mapInArrow(
        count_words, "word string, n long"
    )
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_docs, (n_words, n_distinct) = (
        docs.count(),
        vocabulary.agg(F.zeroifnull(F.sum("n")), F.count("*")).first(),
    )
    return UnigramModel(vocabulary, n_docs, n_words + n_docs, n_distinct + (n_docs > 0))


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    text: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

    A token seen c times has probability (c + 0.5) / (tokens + 0.5 * (distinct + 1)). Null or empty text is a single
    end-of-text token. Rows are scored independently, including duplicates, and empty input returns no rows.
    """
    short_words = model.vocabulary.filter(
        F.octet_length("word") <= MAX_BROADCAST_WORD_LENGTH
    )
    top_words = filter_most_frequent(short_words, broadcast_words).toArrow()
    lookup = docs.sparkSession.sparkContext.broadcast(
        (top_words["word"].combine_chunks(), top_words["n"].to_numpy())
    )

    def score_common_words(texts: pa.Array) -> list[pa.Array]:
        (tokens, row_ids), (common_words, counts) = words(texts), lookup.value
        indices = pc.index_in(tokens, common_words)
        found = indices.is_valid().to_numpy(zero_copy_only=False)
        log_sums = np.bincount(
            row_ids[found],
            np.log10(counts + SMOOTHING)[indices.drop_null()],
            len(texts),
        ).astype(float)
        fields = [np.bincount(row_ids[found], minlength=len(texts)), log_sums]
        rare_words = group_into_lists(
            tokens.filter(~found), row_ids[~found], len(texts)
        )
        return [
            pa.StructArray.from_arrays([*fields, rare_words], ["known", "logs", "rare"])
        ]

    id_col, common_col, rare_col = (
        unique_column_name(docs, name)
        for name in ("row_no", "common_words", "rare_words")
    )
    schema = f"{common_col} struct<known: long, logs: double, rare: array<string>>"
    common_scores = with_arrow_columns(
        docs, [text], schema, score_common_words, BYTES_PER_BLOCK
    ).drop(text)
    indexed_df = materialize(
        common_scores.withColumn(id_col, F.monotonically_increasing_id())
    )
    rare_sums = F.struct(
        F.count("n").alias("known"),
        F.sum(F.log10(F.zeroifnull("n") + SMOOTHING)).alias("logs"),
    )
    rare_scores = (
        indexed_df.select(id_col, F.explode(F.col(common_col)["rare"]).alias("word"))
        .join(model.vocabulary, "word", "left")
        .groupBy(id_col)
        .agg(rare_sums.alias(rare_col))
    )

    n_tokens = F.col(common_col)["known"] + F.size(F.col(common_col)["rare"]) + 1
    n_known, log_sum = (
        F.col(common_col)[field] + F.zeroifnull(F.col(rare_col)[field])
        for field in ("known", "logs")
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_known + int(model.ends > 0),
        "base_score": log_sum
        + math.log10(model.ends + SMOOTHING)
        - n_tokens * log_total,
    }
    return (
        indexed_df.join(rare_scores, id_col, "left")
        .withColumns(scores)
        .drop(id_col, common_col, rare_col)
    )
