"""Tests for multi-index nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meancross.llm import queries
from meancross.llm.codebooks import Codebooks
from meancross.llm.neighbours import build_index, search
from tests.compare import assert_rows_equal


def embeddings(spark, rows):
    schema = pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float64())),
            ("cell", pa.string()),
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def recall(results, vectors, query_ids) -> float:
    """Return recall@5, also asserting that all results have the correct scores and order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results, hits = results.toArrow().sort_by("rank").to_pylist(), 0
    assert len(results) == 5 * len(query_ids)
    for query_id in query_ids:
        cosines, query_results = (unit_vectors * unit_vectors[query_id]).sum(axis=1), [
            row for row in results if row["query_id"] == query_id
        ]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable").tolist()
            if vec_id != query_id
        ]
        true_ranks = [ranked_ids.index(row["vec_id"]) for row in query_results]
        assert true_ranks == sorted(set(true_ranks))
        assert [row["score"] for row in query_results] == pytest.approx(
            [cosines[row["vec_id"]] for row in query_results], abs=1e-12
        )
        hits += sum(rank < 5 for rank in true_ranks)
    return hits / len(results)


def test_nearest_cells_yields_all_cells_by_ascending_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = [
        ((np.append(front, back) - query) ** 2).sum()
        for front in codebooks.front
        for back in codebooks.back
    ]
    probe_order = list(codebooks.nearest_cells(query))
    assert probe_order == np.argsort(distances).tolist()
    assert codebooks.cells_before(query, np.array(probe_order)).tolist() == list(
        range(35)
    )


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[
        rng.integers(60, size=4_500)
    ] + 0.25 * rng.normal(size=(4_500, 16))
    vectors *= rng.uniform(0.1, 10, (4_500, 1))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, training_rows=1_500)
    assert index.cell_sizes.sum() == len(vectors)
    assert index.measured_recall >= 0.98
    assert index.walks < index.codebooks.cell_count / 10
    results = search(
        index, embeddings_df.filter("vec_id % 25 = 0"), queries_per_block=16
    )
    assert recall(results, vectors, range(0, 4_500, 25)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (9, [2.0, 0, 0]),
        (4, [1e300, 0, 0]),
        (7, [1e-300, 0, 0]),
        (5, [-3.0, 4, 0]),
        (5, [-3.0, 4, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0, 0],
        [1.0, None, 0],
        [1.0, math.nan, 0],
        [1.0, -math.inf, 0],
        [1.0, 0],
    ]
    embeddings_df = embeddings(
        spark, [*rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0, 0])]
    )
    results = search(
        build_index(embeddings_df),
        embeddings_df.filter("NOT vec_id <=> 4 AND NOT vec_id <=> 7"),
    )
    expected = [
        (9, 1, 4, 1.0),
        (9, 2, 7, 1.0),
        (9, 3, 5, -0.6),
        (5, 1, 4, -0.6),
        (5, 2, 7, -0.6),
        (5, 3, 9, -0.6),
    ]
    assert_rows_equal(results, expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no rows", "one row"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert search(
        build_index(embeddings(spark, rows)), embeddings(spark, [(1, [2.0])])
    ).isEmpty()


def test_query_meets_target_recall(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            queries.nearest_embeddings(spark, sample_dir),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )
