"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `documents` and
`labels`. Its output is materialized to Parquet before the next stage, so losing an executor only requires recomputing
part of one stage. Every stage except the last preserves its input columns, whatever the schema, and all stages accept
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from meancross.llm.exact_duplicates import drop_exact_duplicates
from meancross.llm.frames import unique_column_name
from meancross.llm.mixing import MixtureConfig, mix_sources
from meancross.llm.near_duplicates import drop_near_duplicates
from meancross.llm.pieces import encode_pieces
from meancross.llm.queries import (
    PIECE_VOCABULARY,
    TARGET_WEIGHTS,
    source_to_domain,
    moderation_chain,
    vocabulary_path,
    word_count,
)
from meancross.llm.toxicity import drop_toxic
from meancross.scratch import materialize
from meancross.sources.tables import read_table

MIXTURE_FRACTION = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the moderation chain trained on `labels`. Null, empty and duplicate texts are kept."""
    return drop_toxic(docs, moderation_chain(spark, sf_dir), "toxic")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts with a five-word shingle similarity of at least 0.8, keeping the smallest id per group.

    Texts with no words and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count using the target weights, in one epoch to avoid reintroducing duplicates.

    A null language or source forms its own group, and texts with no words do not count toward the total.
    """
    domain_col = unique_column_name(docs, "domain")
    epoch_col = unique_column_name(docs, "epoch")
    config = MixtureConfig(
        (domain_col, "lang", "source"), TARGET_WEIGHTS, share=MIXTURE_FRACTION
    )
    mixed = mix_sources(
        docs.withColumn(domain_col, source_to_domain("source")),
        config,
        word_count("text"),
        epoch=epoch_col,
    )
    return mixed.drop(domain_col, epoch_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids`, a reversible tokenization using merge dropout. Null text yields no tokens."""
    return encode_pieces(docs, vocabulary_path(PIECE_VOCABULARY)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
