"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass sets the filter bits that more than one text hashes to. The second probes the filter: a row with any
bit unset is definitely unique and passes straight through, so only duplicate candidates are shuffled and compared by
SHA-256. A false positive costs one extra shuffled row and never changes the result.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Nulls are
treated as empty, and texts are hashed in full regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.llm.bloom import BloomFilter
from meancross.llm.frames import text_or_empty
from meancross.scratch import materialize

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def text_digest(text: str) -> Column:
    """Return the lowercase hex SHA-256 digest of the whitespace-normalised text."""
    return F.sha2(
        F.regexp_replace(text_or_empty(text), IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def mark_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per input row with its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    `keep_id` is the smallest id in the duplicate group (nulls last), and `kept` is true if it equals the row's id.
    Repeated rows each count towards `group_size` and get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    digest = F.col("text_sha256")
    candidates, unique = _split_duplicate_candidates(
        docs.select(F.col(doc_id).alias("id"), text_digest(text).alias("text_sha256")),
        digest,
    )
    groups = candidates.groupBy(digest).agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Materialize the groups to get a plain join, so Spark can split partitions skewed by a heavily duplicated text.
    marked_candidates = candidates.join(materialize(groups), "text_sha256")
    marked_unique = unique.withColumns(
        {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return marked_candidates.unionByName(marked_unique).select(
        F.col("id").alias(doc_id), "keep_id", "group_size", is_kept, digest
    )


def drop_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id and all of its columns.

    Null ids sort last, and exactly one row is kept when several share an id and text. Empty input returns no rows.
    """
    digest = text_digest(text)
    candidates, unique = build_duplicate_filter(docs, text).split(docs, digest)
    sort_key = F.struct(F.isnull(doc_id), F.col(doc_id))
    keyed = candidates.select(
        digest.alias("digest"), sort_key.alias("rank"), F.struct("*").alias("row")
    )
    return unique.union(
        keyed.groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def build_duplicate_filter(docs: DataFrame, text: str = "text") -> BloomFilter:
    """Build a Bloom filter of the duplicated digests, sized by their count rather than by the corpus.

    Full rows are probed against this filter, so it should remain small enough to broadcast even when the filter
    over all digests is not. That larger filter is only probed with digests, which are cheaper to shuffle.
    """
    digest = F.col("digest")
    candidates, _ = _split_duplicate_candidates(
        docs.select(text_digest(text).alias("digest")), digest
    )
    return BloomFilter.of(
        materialize(candidates.groupBy(digest).count().filter(F.col("count") > 1)),
        digest,
    )


def _split_duplicate_candidates(
    digests: DataFrame, digest: Column
) -> tuple[DataFrame, DataFrame]:
    """Run both Bloom filter passes over narrow rows and return (duplicate candidates, definitely unique rows)."""
    materialized = materialize(digests)
    return BloomFilter.of(materialized, digest, min_times=2).split(materialized, digest)
