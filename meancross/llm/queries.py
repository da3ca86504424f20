"""Predefined corpus queries. Each takes `(spark, data_dir)`, and some have equivalent DuckDB SQL.

They read `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `embeddings` (vec_id,
embedding) and `pages` (page_id, url, html). Vocabulary files are loaded from the directory set in TOKENIZER_DIR.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meancross.llm.chosen_paths import ForestConfig
from meancross.llm.context_mixing import fit_context_model, score_texts
from meancross.llm.exact_duplicates import mark_exact_duplicates
from meancross.llm.extraction import extract_main_text
from meancross.llm.frames import text_or_empty
from meancross.llm.mixing import MixtureConfig, mix_sources
from meancross.llm.near_duplicates import mark_near_duplicates
from meancross.llm.neighbours import build_index, search
from meancross.llm.pieces import encode_pieces
from meancross.llm.token_counts import count_tokens
from meancross.llm.toxicity import THRESHOLD, ClassifierChain, fit_chain, score_toxicity
from meancross.llm.unigrams import fit_unigrams, score_unigrams
from meancross.operators.keys import null_safe_join
from meancross.scratch import materialize
from meancross.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 1_024
QUERY_STRIDE, NEIGHBOURS = 50, 5
STRICT_SIMILARITY_THRESHOLD = 0.85
FOLDS, HELD_OUT_FOLD = 5, 1

# Sources by domain. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "science": ["src4", "src5", "src6", "src7"],
    "news": ["src8", "src9", "src10", "src11"],
}
TARGET_WEIGHTS = {
    ("web",): 4,
    ("books",): 3,
    ("science",): 2,
    ("news",): 1,
    ("web", "en"): 3,
    ("books", "en"): 3,
    ("science", "en"): 5,
    ("web", "en", "src0"): 4,
}

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (SELECT *, crc32(CAST(doc_id AS VARCHAR)) % {FOLDS} = {HELD_OUT_FOLD} AS held_out FROM documents)
), vocabulary AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM vocabulary
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token), totals
GROUP BY doc_id, held_out
"""


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def source_to_domain(source_col: str) -> Column:
    """Map each source to its domain, defaulting to `web`."""
    cases = (
        F.when(F.col(source_col).isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count when budgeting."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"\S+")).cast("long")


def moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labels in `data_dir`, predicting junk first and then toxicity."""
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels_df, ["junk", "toxic"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours, by cosine similarity, of every 50th embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search(build_index(embeddings_df, NEIGHBOURS), queries_df, NEIGHBOURS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over the 1,024-token context limit."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), vocabulary_path(BYTE_VOCABULARY)
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.85."""
    return mark_near_duplicates(
        _read_texts(spark, data_dir),
        ForestConfig(threshold=STRICT_SIMILARITY_THRESHOLD),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mixture, listed by document and epoch, with at most two epochs per document."""
    columns = (
        "doc_id",
        source_to_domain("source").alias("domain"),
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
    )
    sizes_df = materialize(read_table(spark, data_dir, "documents").select(*columns))
    return mix_sources(
        sizes_df,
        MixtureConfig(("domain", "lang", "source"), TARGET_WEIGHTS, max_epochs=2),
        F.col("n_tokens"),
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE-dropout and flag whether the round trip is lossless."""
    encoded_df = encode_pieces(
        _read_texts(spark, data_dir), vocabulary_path(PIECE_VOCABULARY), verify=True
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and word unigram models fitted on 4 of 5 folds."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs_df = _read_texts(spark, data_dir).withColumn("text_hash", F.xxhash64("text"))
    train_df = docs_df.filter(~is_held_out)
    join_keys = ["doc_id", "text_hash"]
    unigram_model = fit_unigrams(train_df)
    context_scores_df = score_texts(
        docs_df, fit_context_model(train_df), keep_text=False
    ).dropDuplicates(join_keys)
    return null_safe_join(
        score_unigrams(docs_df, unigram_model), context_scores_df, join_keys
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * F.col("total_bits")).alias("score"),
        "bits_per_byte",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and mark the document to keep in each group."""
    return mark_exact_duplicates(_read_texts(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    articles_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict junk and toxicity probabilities per document, flagging those above the toxicity threshold."""
    scored_df = score_toxicity(
        _read_texts(spark, data_dir), moderation_chain(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", "p_junk", "p_toxic", (F.col("p_toxic") > THRESHOLD).alias("toxic")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
