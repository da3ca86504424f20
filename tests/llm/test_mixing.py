"""Tests for weighted hierarchical budget allocation and per-leaf sampling in seeded epoch order."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meancross.llm import queries
from meancross.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from meancross.sources.tables import read_table
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe

LEVELS = ("domain", "lang", "source")
DOC_SIZES_SCHEMA = "doc_id long, lang string, source string, size long"
AVAILABLE_SIZES = {
    "web en a": 1_000,
    "web en b": 10,
    "web de a": 1_000,
    "books en c": 100,
    "books en d": 0,
    "spam en e": 500,
}
WEIGHTS = {("web",): 3, ("spam",): 0, ("web", "en"): 2}


@pytest.mark.parametrize(
    "tokens, max_epochs, expected",
    [
        (40, 1, [10, 10, 10, 10]),
        (400, 1, [190, 10, 100, 100]),
        (1_400, 2, [780, 20, 400, 200]),
        (1_900, 1, [1_000, 10, 790, 100]),
        (9_999, 1, [1_000, 10, 1_000, 100]),
    ],
    ids=[
        "no shortage",
        "a sibling makes up",
        "a domain makes up",
        "a language makes up",
        "everything",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, max_epochs, expected
):
    leaf_sizes = make_dataframe(
        spark, AVAILABLE_SIZES.items(), "leaf string, supply long"
    ).withColumn("leaf", F.split("leaf", " "))
    budgets = allocate_leaf_budgets(
        leaf_sizes, MixtureConfig(LEVELS, WEIGHTS, tokens, max_epochs=max_epochs)
    ).collect()
    assert {" ".join(row.leaf): row.budget for row in budgets} == dict(
        zip(AVAILABLE_SIZES, expected)
    )


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(0)
    leaves = [("en", "hot")] * 12 + [("en", None), (None, "hot")]
    rows = [
        (doc_id, *rng.choice(leaves), rng.choice([None, -3, 0, 5, 50, 400]))
        for doc_id in range(1_400)
    ]
    rows += [*rows[:60], (None, "en", "hot", 7), (5_000, "en", "hot", 10**9)]
    budgets = {("en", "hot"): 40_000, ("en", None): 20_000, (None, "hot"): 15_000}
    config = MixtureConfig(
        ("lang", "source"),
        {(None,): 0.25, ("en", "hot"): 2},
        75_000,
        max_epochs=9,
        seed=4,
    )
    docs = make_dataframe(spark, rows, DOC_SIZES_SCHEMA)

    candidates_by_leaf = defaultdict(lambda: defaultdict(list))
    doc_epochs = docs.withColumn(
        "epoch", F.explode(F.lit(list(range(9))).cast("array<long>"))
    )
    for row in doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(4), "epoch", "doc_id")
    ).collect():
        candidates_by_leaf[row.lang, row.source][row.epoch, row.draw].append(row)
    expected = []
    for leaf, remaining_budget in budgets.items():
        for _, tied_rows in sorted(candidates_by_leaf[leaf].items()):
            if remaining_budget > 0:
                expected += [(row.epoch, str(row.doc_id)) for row in tied_rows]
                remaining_budget -= sum(max(row.size or 0, 0) for row in tied_rows)
    assert max(expected)[0] >= 2

    mixed_rows = (
        mix_sources(
            with_conflicting_columns(docs.repartition(5)), config, F.col("size")
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted((row["epoch"], str(row["doc_id"])) for row in mixed_rows) == sorted(
        expected
    )
    assert_conflicting_columns_preserved(mixed_rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(
        make_dataframe(spark, [], DOC_SIZES_SCHEMA),
        MixtureConfig(("source",)),
        F.col("size"),
    ).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("a",): -1}}, {"weights": {("a", "b"): 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(("source",), **settings)


def test_query_token_shares_match_domain_weights(spark, sample_dir):
    total_tokens = (
        read_table(spark, sample_dir, "documents")
        .agg(F.sum(queries.word_count("text")))
        .first()[0]
    )
    shares = (
        queries.training_mixture(spark, sample_dir)
        .groupBy("domain")
        .agg(F.sum("n_tokens") / total_tokens)
        .collect()
    )
    assert dict(shares) == pytest.approx(
        {"web": 0.4, "books": 0.3, "science": 0.2, "news": 0.1}, abs=0.05
    )
