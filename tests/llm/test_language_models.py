"""Tests that context mixing yields valid probabilities that improve with training, and the unigram baseline is exact."""

import math
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from meancross.llm import context_mixing, queries
from meancross.llm.context_mixing import fit_context_model, score_texts, text_events
from meancross.llm.mixer import Counters, Mixer, pack_ngrams
from meancross.llm.unigrams import fit_unigrams, score_unigrams
from tests.compare import assert_frames_equal
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

TRAINING_TEXTS = [
    *(generate_text(seed, 300) for seed in range(200)),
    *EDGE_CASE_TEXTS * 2,
]
ORDERS, EVENTS_PER_STREAM = (1, 2, 3, 5), 40_000


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        documents(spark, TRAINING_TEXTS), ORDERS, events_per_stream=EVENTS_PER_STREAM
    )


@pytest.fixture(scope="module")
def counters(model):
    """Collect all of the model's n-gram counts into a single `Counters` instance."""
    events, counts = (column.to_numpy() for column in model.events.toArrow().columns)
    return Counters.of(
        ORDERS, pack_ngrams(events, ORDERS).ravel(), np.tile(counts, len(ORDERS))
    )


@pytest.fixture(scope="module")
def mixer(model, counters):
    return Mixer(counters, model.parameters)


def bits_in_context(events, order):
    return [
        (event % 256 ** (order + 1) >> shift, shift)
        for event in events.tolist()
        for shift in range(7, -1, -1)
    ]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_text_events_pack_each_byte_with_its_context():
    events, lengths = text_events(pa.array([" A\t\té ", None, "b"]), order=2)
    expected = [
        b"\n\na",
        b"\na ",
        b"a \xc3",
        b" \xc3\xa9",
        b"\xc3\xa9\n",
        b"\n\n\n",
        b"\n\nb",
        b"\nb\n",
    ]
    assert [event.to_bytes(3, "big") for event in events.tolist()] == expected
    assert lengths.tolist() == [5, 1, 2]


def test_bit_counts_are_exact_for_seen_and_unseen_contexts(counters):
    training_events, _ = text_events(pa.array(TRAINING_TEXTS), max(ORDERS))
    query_events = np.union1d(
        training_events,
        text_events(pa.array([generate_text(-1_000, 500)[::-1]]), max(ORDERS))[0],
    )
    for order, same_bit_counts, opposite_bit_counts in zip(
        ORDERS, *counters.bit_counts(query_events)
    ):
        counts, bits = Counter(
            bits_in_context(training_events, order)
        ), bits_in_context(query_events, order)
        assert np.array_equal(same_bit_counts, [counts.get(bit, 0) for bit in bits])
        assert np.array_equal(
            opposite_bit_counts,
            [counts.get((prefix ^ 1, shift), 0) for prefix, shift in bits],
        )


def test_unseen_contexts_do_not_use_counts_from_other_contexts(spark):
    model = fit_context_model(documents(spark, TRAINING_TEXTS[:50]), orders=(2,))
    # Synthetic permutations of the same bytes. Every byte after the first has an unseen context.
    texts = ["#" + "".join(digits) for digits in permutations("12345")]
    assert (
        np.ptp(
            [
                row.total_bits
                for row in score_texts(documents(spark, texts), model).collect()
            ]
        )
        < 1e-4
    )


def test_partition_event_counts_are_complete_when_buffer_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(context_mixing, "EVENTS_PER_TALLY", 2_000)
    counts = Counter()
    for batch in context_mixing._count_partition_events(
        (pa.record_batch({"text": [text]}) for text in TRAINING_TEXTS[:20]), order=4
    ):
        counts.update(dict(zip(*batch.to_pydict().values())))
    assert counts == Counter(text_events(pa.array(TRAINING_TEXTS[:20]), 4)[0].tolist())


@pytest.mark.parametrize("context", [b"ba ce", b"\n\n\n\n\n", b"\xff#?\x00!"])
def test_byte_probabilities_sum_to_one(mixer, context):
    events = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert (2 ** -mixer.costs(events)).sum() == pytest.approx(1)


def test_trained_mixer_outperforms_averaging_on_unseen_text(mixer, counters):
    events, _ = text_events(pa.array([generate_text(-1_000, 5_000)]), max(ORDERS))
    averaging_mixer = Mixer(counters)
    assert mixer.costs(events).mean() < averaging_mixer.costs(events).mean() < 3


def test_scores_aggregate_byte_costs_and_distinguish_prose_from_noise(
    spark, model, mixer
):
    unseen_text = generate_text(-1_000, 300_000)
    texts = [unseen_text, unseen_text[:2_000][::-1], *EDGE_CASE_TEXTS * 2]
    docs = made_up.with_conflicting_columns(documents(spark, texts)).coalesce(1)
    rows = score_texts(docs, model).toArrow().sort_by("doc_id").to_pylist()
    costs = [
        mixer.costs(text_events(pa.array([text], pa.string()), max(ORDERS))[0])
        for text in texts[1:]
    ]
    assert [row["total_bits"] for row in rows[1:]] == pytest.approx(
        [cost.sum() for cost in costs]
    )
    assert [row["bits_per_byte"] for row in rows[1:]] == pytest.approx(
        [cost.mean() for cost in costs]
    )
    assert rows[0]["bits_per_byte"] < 2.3 < 6 < rows[1]["bits_per_byte"]
    made_up.assert_conflicting_columns_preserved(rows)


def test_scores_are_independent_of_broadcast_size(spark, model):
    docs = documents(spark, [generate_text(-1_000, 2_000), *TRAINING_TEXTS[-40:]])
    no_broadcast, partial_broadcast, full_broadcast = (
        sorted(score_texts(docs, model, broadcast_events=n).collect())
        for n in (0, 500, 10**6)
    )
    assert no_broadcast == partial_broadcast == full_broadcast


def test_model_is_independent_of_partitioning(spark, model):
    docs = documents(spark, TRAINING_TEXTS[::-1]).repartition(3)
    refitted_model = fit_context_model(
        docs, ORDERS, events_per_stream=EVENTS_PER_STREAM
    )
    assert np.array_equal(refitted_model.parameters, model.parameters)


def test_model_stores_all_distinct_events_and_broadcasts_small_subset(model, counters):
    assert model.events.count() == len(
        np.unique(text_events(pa.array(TRAINING_TEXTS), max(ORDERS))[0])
    )
    assert 0 < len(model.crowded.value.grams) < len(counters.grams) / 20


def test_context_keys_do_not_collide_across_orders():
    contexts = (
        pack_ngrams(text_events(pa.array(TRAINING_TEXTS[:20]), max(ORDERS))[0], ORDERS)
        >> 8
    )
    assert all(contexts.max(axis=1)[:-1] < contexts.min(axis=1)[1:])


@pytest.mark.parametrize(
    "settings",
    [{"orders": ()}, {"orders": (2, 1)}, {"orders": (1, 7)}, {"events_per_stream": 3}],
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        fit_context_model(documents(spark, []), **settings)


def test_models_fitted_on_empty_input_are_uniform(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, ["a b"])
    context_model = fit_context_model(empty_df)
    unigram_model = fit_unigrams(empty_df)
    assert score_texts(
        single_doc_df, context_model
    ).first().bits_per_byte == pytest.approx(8)
    assert tuple(score_unigrams(single_doc_df, unigram_model).first()) == pytest.approx(
        (0, 3, 0, 0)
    )
    assert (
        score_texts(empty_df, context_model).isEmpty()
        and score_unigrams(empty_df, unigram_model).isEmpty()
    )


def test_unigram_scores_match_reference_when_few_words_are_broadcast(spark):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [generate_text(-1_000, 100_000), "never seen", *EDGE_CASE_TEXTS]
    docs = made_up.with_conflicting_columns(documents(spark, texts))
    unigram_model = fit_unigrams(documents(spark, TRAINING_TEXTS))
    rows = (
        score_unigrams(docs.union(docs), unigram_model, broadcast_words=15)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        frequencies = [counts[token] for token in tokens(texts[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in frequencies),
            rel=1e-9,
        )
    made_up.assert_conflicting_columns_preserved(rows)


def test_query_matches_reference_sql_and_compresses_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.UNIGRAM_SCORES_SQL))
    assert_frames_equal(scores.select(expected.column_names), expected)
    assert np.median(scores.filter(scores["held_out"])["bits_per_byte"]) < 2.6


def test_context_mixing_outperforms_unigrams_on_held_out_documents_with_enough_data(
    spark, sample_dir
):
    scores = queries.language_model_scores(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).filter("held_out")
    mixing_score, unigram_score = scores.selectExpr(
        "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)"
    ).first()
    assert unigram_score < mixing_score < 0
