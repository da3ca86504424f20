"""Tests that the chosen-path similarity join yields the same connected components as an all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meancross.llm import queries
from meancross.llm.chosen_paths import ForestConfig
from meancross.llm.components import find_connected_components
from meancross.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from meancross.llm.shingles import ShingleSets
from tests.compare import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
)
from tests.made_up import make_dataframe


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if (
                100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
                and components[a] is not components[b]
            ):
                components[a] |= components[b]
                components |= dict.fromkeys(components[b], components[a])
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            min(components[doc_id]) == doc_id,
        )
        for doc_id, _ in rows
    ]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    boundary_texts = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(500, 604),
        numbered_words(500, 583),
    ]
    chained_texts = [
        numbered_words(start, start + 100) for start in range(1_000, 1_200, 8)
    ][::-1]
    long_text = generate_text(0, 150_000)
    texts = [
        *boundary_texts,
        *chained_texts,
        long_text,
        replace_random_words(long_text, 1, 1_000),
        "A b",
        "a\tB",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    expected = brute_force_near_duplicates(rows, 80)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    marked_df = mark_near_duplicates(
        made_up.with_conflicting_columns(
            make_dataframe(spark, [*rows, (None, texts[0])], DOCS_SCHEMA)
        )
    )
    assert_rows_equal(marked_df, [*expected, (None, 100, None, True)])


def test_cluster_larger_than_leaf_size_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [generate_text(1, 150)]
    for seed in range(300):
        texts.append(
            replace_random_words(
                rng.choice(texts[: 1 + seed // 30]), seed, rng.randint(1, 4)
            )
        )
    texts = texts[::-1] + [
        f"{generate_text(2, 80)} {generate_text(seed, 20)}" for seed in range(3, 100)
    ]
    expected = brute_force_near_duplicates(list(enumerate(texts)), 85)
    assert 100 < sum(row[3] for row in expected) < 300
    assert_rows_equal(
        mark_near_duplicates(
            documents(spark, texts), ForestConfig(threshold=0.85, leaf_size=32)
        ),
        expected,
    )


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(0, 60)
    num_duplicates = 100_000
    duplicates_df = spark.range(num_duplicates).select(
        F.lit(5).cast("long").alias("doc_id"), F.lit(text).alias("text")
    )
    marked_df = mark_near_duplicates(
        duplicates_df.union(
            make_dataframe(
                spark, [(2, f"{text} more"), (1, generate_text(1, 60))], DOCS_SCHEMA
            )
        )
    )
    assert_rows_equal(
        marked_df.groupBy("doc_id", "component_id").count(),
        [(1, 1, 1), (2, 2, 1), (5, 2, num_duplicates)],
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (7, replace_random_words(text, 0, 1)),
        (3, text),
        (3, text),
        (9, generate_text(1, 200)),
        (None, text),
        (1, None),
        (2, None),
    ]
    deduplicated_rows = (
        drop_near_duplicates(
            made_up.with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA))
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["doc_id"] or 0 for row in deduplicated_rows) == [0, 1, 2, 3, 9]
    made_up.assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert_rows_equal(
        queries.near_copies(spark, sample_dir), brute_force_near_duplicates(rows, 85)
    )


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        numbered_words(start + shift, start + shift + 94)
        for start in range(0, 40_000, 200)
        for shift in (0, 10)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    agreement = (
        shingle_sets.signatures()[::2] == shingle_sets.signatures()[1::2]
    ).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 128), rel=0.2)
    assert list(zip(*shingle_sets.similar_pairs(Fraction(4, 5)))) == [
        (i, i + 1) for i in range(0, 400, 2)
    ]


def test_tree_count_grows_with_recall_and_invalid_recall_is_rejected():
    assert (
        ForestConfig(threshold=1).trees
        == 1
        < ForestConfig(recall=0.9).trees
        < ForestConfig(recall=0.9999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(recall=1)


@pytest.mark.parametrize("links_per_block", [1, 100])
def test_finds_connected_components_when_graph_spans_multiple_tasks(
    spark, links_per_block
):
    nodes = random.Random(0).sample(range(1_000, 2_000), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((99, spoke) for spoke in range(10, 100)),
        (-5, 2**62),
    ]
    edges += [(2**62, -5), (7, 7), (8, None)]
    expected = [(node, min(nodes)) for node in nodes] + [
        (node, 10) for node in range(10, 100)
    ]
    components_df = find_connected_components(
        make_dataframe(spark, edges, "a long, b long"), links_per_block
    )
    assert_rows_equal(components_df, [*expected, (-5, -5), (2**62, -5)])
