"""Tests that token counts and piece IDs match the reference tokenizers, and BPE dropout round-trips losslessly."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meancross.llm import piece_model, queries, token_counts
from meancross.llm.hashing import ABSENT, HashTable
from meancross.llm.piece_model import PieceModel
from meancross.llm.pieces import decode_pieces, encode_pieces
from meancross.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, vocabulary_path
from tests.compare import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 250_000),
    "a" * 30_000,
    " " * 5_000,
    *[generate_text(1, 300)] * 2,
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "the",
    "1",
    "!",
    "é",
    "\u00a0",
    "<|endoftext|>",
]
RANDOM_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)
RANDOM_TEXTS = st.lists(RANDOM_TEXT, min_size=1)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def byte_library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(byte_library):
    return token_counts._Encoder(byte_library.to_str(), cache_entries=50)


@pytest.fixture(scope="module")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path(PIECE_VOCABULARY))


def encode(model, texts, dropout, first_key=0):
    keys = (np.arange(len(texts), dtype=np.uint64) + first_key) << 40
    return model.encode(pa.array(texts, pa.string()), keys, dropout)


def test_hash_table_returns_stored_values_and_absent_for_missing_keys():
    keys = np.append(
        np.random.default_rng(0).integers(1, 2**64, 4_095, np.uint64), np.uint64(0)
    )
    table = HashTable.of(keys, np.arange(len(keys)))
    assert table.get(keys).tolist() == list(range(len(keys)))
    assert (
        set(table.get(keys + 1))
        == set(HashTable.of(keys[:0], keys[:0]).get(keys))
        == {ABSENT}
    )


@pytest.mark.parametrize(
    "tiers",
    [{}, {"table_entries": 0, "cache_entries": 0}],
    ids=["full tiers", "empty tiers"],
)
def test_token_counts_match_reference_regardless_of_cache_sizes(
    spark, byte_library, capsys, tiers
):
    docs = made_up.with_conflicting_columns(documents(spark, TEXTS)).withColumn(
        "N_TOKENS", F.lit("stale")
    )
    counts_df = token_counts.count_tokens(
        docs, vocabulary_path(BYTE_VOCABULARY), **tiers
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    rows = counts_df.toArrow().sort_by("doc_id").to_pylist()
    assert [row["n_tokens"] for row in rows] == [
        len(byte_library.encode(text or "")) for text in TEXTS
    ]
    made_up.assert_conflicting_columns_preserved(rows)


@deterministic_settings
@given(texts=RANDOM_TEXTS)
def test_token_counts_match_reference_for_arbitrary_text(byte_library, encoder, texts):
    empty_table = HashTable.of(np.empty(0, np.uint64), np.empty(0))
    assert encoder.count(pa.array(texts), empty_table).tolist() == [
        len(byte_library.encode(text)) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level"):
        token_counts.count_tokens(
            documents(spark, []), vocabulary_path("word_bpe_49k.json")
        )


def test_token_count_query_matches_reference(spark, sample_dir, byte_library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    counts = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            len(byte_library.encode(doc["text"])),
        )
        for doc in docs
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, sample_dir),
        [(*row, row[2] > 1_024) for row in counts],
    )


def test_piece_ids_match_reference_without_dropout(spark, piece_library):
    docs = made_up.with_conflicting_columns(documents(spark, TEXTS))
    rows = (
        encode_pieces(docs, vocabulary_path(PIECE_VOCABULARY), dropout=0)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row["piece_ids"] for row in rows] == [
        piece_library.encode(text or "") for text in TEXTS
    ]
    made_up.assert_conflicting_columns_preserved(rows)


@deterministic_settings
@given(texts=RANDOM_TEXTS, dropout=st.sampled_from([0.1, 0.5, 1]))
def test_encoding_matches_reference_and_round_trips_for_arbitrary_text(
    model, piece_library, texts, dropout
):
    plain_texts = [text.replace("▁", "") for text in texts]
    assert encode(model, plain_texts, 0).to_pylist() == [
        piece_library.encode(text) for text in plain_texts
    ]
    texts_with_markers = [*texts, "▁a ▁"]
    encoded = encode(model, texts_with_markers, dropout)
    assert (
        model.decode(encoded).to_pylist()
        == [piece_library.decode(ids) for ids in encoded.to_pylist()]
        == texts_with_markers
    )


def test_dropout_skips_merges_at_configured_rate_and_varies_by_position(model):
    single_merge_words = " ".join(["a"] * 20_000)
    assert len(encode(model, [single_merge_words], 0.1)[0]) == pytest.approx(
        22_000, abs=150
    )
    assert len(encode(model, [single_merge_words], 1)[0]) == 40_000
    assert (
        len(
            {
                tuple(ids)
                for ids in encode(model, ["internationally"] * 200, 0.2).to_pylist()
            }
        )
        > 20
    )


def test_encoding_is_independent_of_merge_queue_batching_and_pop_strategy(
    model, monkeypatch
):
    texts = [generate_text(seed, 400) for seed in range(5)] + EDGE_CASE_TEXTS
    expected = encode(model, texts, 0.3)
    monkeypatch.setattr(piece_model, "AGENDA_CHARACTERS", 700)
    assert encode(model, texts, 0.3) == expected
    monkeypatch.setattr(piece_model, "MIN_WORDS_PER_STEP", 10**9)
    assert encode(model, texts, 0.3) == expected


def test_dropout_depends_on_seed_and_keys_but_not_on_partitioning(spark):
    def collect_piece_ids(docs, seed):
        encoded = encode_pieces(
            docs, vocabulary_path(PIECE_VOCABULARY), seed=seed
        ).toArrow()
        return encoded.sort_by("doc_id")["piece_ids"].to_pylist()

    docs = documents(spark, [generate_text(0, 200)] * 5).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(4))
    )
    baseline = collect_piece_ids(docs.coalesce(1), seed=1)
    assert collect_piece_ids(docs.union(docs).repartition(3), seed=1)[::2] == baseline
    assert len({tuple(ids) for ids in baseline + collect_piece_ids(docs, seed=2)}) == 10


def test_decoding_handles_null_empty_special_and_invalid_ids(spark, piece_library):
    expected_by_ids = {
        None: "",
        (): "",
        (1, *piece_library.encode("a b"), 2): "a b",
        (None, -1, 10**6, 0, 258): "\ufffd" * 5,
    }
    df = spark.createDataFrame(
        [(ids and list(ids),) for ids in expected_by_ids], "piece_ids array<int>"
    )
    decoded = decode_pieces(df, vocabulary_path(PIECE_VOCABULARY)).collect()
    assert [row.decoded for row in decoded] == list(expected_by_ids.values())


def test_piece_query_round_trips_documents(spark, sample_dir, piece_library):
    rows = queries.dropout_pieces(spark, sample_dir).toArrow().sort_by("doc_id")
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert piece_library.decode(rows["piece_ids"].to_pylist()) == texts
    assert all(rows["lossless"].to_pylist())
    assert sum(rows["n_pieces"].to_pylist()) > 1.03 * sum(
        map(len, piece_library.encode(texts))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model_path = vocabulary_path(PIECE_VOCABULARY)
    assert token_counts.count_tokens(
        empty_df, vocabulary_path(BYTE_VOCABULARY)
    ).isEmpty()
    assert decode_pieces(encode_pieces(empty_df, model_path), model_path).isEmpty()
