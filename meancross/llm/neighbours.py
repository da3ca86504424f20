"""Approximate nearest neighbour search by cosine with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each vector are quantised separately, and the pair of centroids identifies its cell. A query probes
cells in order of ascending summed distance and reranks their entries using the original vectors. The probe depth is
calibrated at build time by running a brute-force search for a sample of the indexed rows.

Entries are partitioned into evenly sized shards, with large cells split across several to limit skew. Each task
holds one shard and one block of the queries routed to it.

A vector is excluded from both indexing and search if it or its id is null, if it is all zeros, if a component is
null or not finite, or if its dimension does not match the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meancross.llm.codebooks import Codebooks
from meancross.llm.frames import sample_by_hash
from meancross.llm.texts import lengths_to_offsets
from meancross.scratch import materialize
from meancross.series import require_positive
from meancross.session import get_shuffle_partitions

TARGET_RECALL = 0.98
TRAINING_ROWS = 20_000
CALIBRATION_QUERIES = 200
ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 1_024
MIN_SHARD_ENTRIES, MAX_SHARD_ENTRIES = 256, 8_192
SHARDS_PER_TASK = 2
QUERIES_PER_BLOCK = 512
SEARCH_RESULT_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over materialized `entries` (id, vector, cell). Each query probes `walks` cells.

    `measured_recall` is the fraction of the calibration queries' true neighbours found at that probe depth.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    walks: int
    measured_recall: float

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)


def build_index(
    vectors_df: DataFrame,
    k: int = 5,
    recall: float = TARGET_RECALL,
    training_rows: int = TRAINING_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Index all valid vectors and calibrate the probe depth to reach the target `recall` at `k`.

    The index uses the most common vector dimension. The codebooks are fitted on at most `training_rows` rows sampled
    by hash, and at most `calibration_queries` of those are used for calibration. Empty input produces an index that
    returns no results.
    """
    require_positive(
        k=k, training_rows=training_rows, calibration_queries=calibration_queries
    )
    valid_df = _filter_valid_vectors(vectors_df, id_col, vector_col)
    length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = length_counts_df.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    indexable_df = valid_df.filter(F.size("vector") == dimension)
    sample = sample_by_hash(indexable_df, F.xxhash64("id"), training_rows).toArrow()
    n_centroids = min(max(1, math.isqrt(n_rows // ENTRIES_PER_CELL)), MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _l2_normalize(sample["vector"]) if n_rows else np.ones((1, 1)), n_centroids
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(codebooks.cells_of(_l2_normalize(batch["vector"])))
            )

    entries_df = materialize(
        indexable_df.mapInArrow(
            assign_cells, "id long, vector array<double>, cell long"
        )
    )
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    depths = (
        _measure_probe_depths(entries_df, codebooks, sample[-calibration_queries:], k)
        if n_rows > 1
        else []
    )
    if len(depths) == 0:
        return MultiIndex(entries_df, codebooks, cell_sizes, codebooks.cell_count, 1.0)
    nprobe = int(np.quantile(depths, recall, method="higher")) + 1
    return MultiIndex(
        entries_df, codebooks, cell_sizes, nprobe, float(np.mean(depths < nprobe))
    )


def search(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int = 5,
    queries_per_block: int = QUERIES_PER_BLOCK,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, 1-based `rank`, entry id and cosine `score`.

    Entries with the query's own id are excluded, and ties go to the smaller id. Probing continues until `k` other
    entries are found, so a query gets fewer results only if the index has no more. Results are deduplicated by id,
    keeping the highest score. Other columns are ignored.
    """
    require_positive(k=k, queries_per_block=queries_per_block)
    target_size = int(index.cell_sizes.sum()) // (
        SHARDS_PER_TASK * get_shuffle_partitions(queries_df.sparkSession)
    )
    shard_size = min(max(target_size, MIN_SHARD_ENTRIES), MAX_SHARD_ENTRIES)
    codebooks, nprobe = index.codebooks, index.walks
    # Start offset of each cell, as if the entries were sorted by cell. Shards are equal-sized ranges of that order.
    offsets_broadcast = queries_df.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(index.cell_sizes)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_offsets = offsets_broadcast.value
        cell_sizes = np.diff(cell_offsets).tolist()
        for batch in batches:
            for row, query in enumerate(_l2_normalize(batch["vector"])):
                cells = np.sort(
                    np.fromiter(
                        _probe_cells(codebooks, cell_sizes, query, nprobe, k + 1),
                        np.int64,
                    )
                )
                shards, shard_cells = _cells_by_shard(cells, cell_offsets, shard_size)
                replicated = batch.take(np.full(len(shards), row))
                yield replicated.append_column("shard", shards).append_column(
                    "cells", shard_cells
                )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_offsets = offsets_broadcast.value
        for batch in batches:
            cells = batch["cell"].to_numpy()
            salts = batch["draw"].to_numpy()
            positions = cell_offsets[cells] + salts % (
                cell_offsets[cells + 1] - cell_offsets[cells]
            )
            yield batch.drop_columns("draw").append_column(
                "shard", pa.array(positions // shard_size)
            )

    def rerank_block(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(queries, entries.sort_by("cell"), k)

    valid_df = _filter_valid_vectors(queries_df, id_col, vector_col).filter(
        F.size("vector") == index.dimension
    )
    routed_df = materialize(
        valid_df.mapInArrow(
            route_queries,
            "id long, vector array<double>, shard long, cells array<long>",
        )
    )
    block_counts_df = materialize(
        routed_df.groupBy("shard").agg(
            F.ceil(F.count("*") / queries_per_block).alias("blocks")
        )
    )
    query_blocks_df = routed_df.join(block_counts_df, "shard").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    entry_blocks_df = (
        index.entries.withColumn("draw", F.xxhash64("id"))
        .mapInArrow(
            assign_shards, "id long, vector array<double>, cell long, shard long"
        )
        .join(block_counts_df.toDF("shard", "copies"), "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    cogrouped = query_blocks_df.groupBy("shard", "block").cogroup(
        entry_blocks_df.groupBy("shard", "block")
    )
    return _top_k_per_query(
        cogrouped.applyInArrow(rerank_block, SEARCH_RESULT_SCHEMA), k
    ).withColumnRenamed("id", id_col)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return typed_df.filter(
        F.isnotnull("id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix of unit rows. Scaling first avoids overflow when squaring."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def _probe_cells(
    codebooks: Codebooks,
    sizes: list[int],
    query: np.ndarray,
    nprobe: int,
    n_needed: int,
) -> Iterator[int]:
    """Yield the non-empty cells among the nearest `nprobe`, continuing until they cover `n_needed` entries."""
    for depth, cell in enumerate(codebooks.nearest_cells(query)):
        if depth >= nprobe and n_needed <= 0:
            return
        if sizes[cell]:
            n_needed -= sizes[cell]
            yield cell


def _cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_size: int
) -> tuple[pa.Array, pa.Array]:
    """Group sorted `cells` by shard, returning the shard ids and the list of cells in each."""
    first = cell_offsets[cells] // shard_size
    last = (cell_offsets[cells + 1] - 1) // shard_size
    shards, counts = np.unique(_concat_ranges(first, last + 1), return_counts=True)
    return pa.array(shards), pa.ListArray.from_arrays(
        lengths_to_offsets(counts), np.repeat(cells, last + 1 - first)
    )


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the top `k` candidates, deduplicated by id and excluding `query_id`."""
    candidates = np.flatnonzero(ids != query_id)
    limit = k
    while True:
        cutoff = (
            np.partition(scores[candidates], -limit)[-limit]
            if limit < len(candidates)
            else -np.inf
        )
        top = candidates[scores[candidates] >= cutoff]
        top = top[np.lexsort((ids[top], -scores[top]))]
        top = top[np.sort(np.unique(ids[top], return_index=True)[1])]
        if len(top) >= k or limit >= len(candidates):
            return top[:k]
        limit *= 4


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries from its probed cells. `entries` must be sorted by cell."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and entries.num_rows:
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _l2_normalize(entries["vector"])
        for query_id, query, probed in zip(
            queries["id"].to_pylist(),
            _l2_normalize(queries["vector"]),
            queries["cells"],
        ):
            rows = _concat_ranges(
                *(
                    np.searchsorted(cells, probed.values, side)
                    for side in ("left", "right")
                )
            )
            # Unlike a matrix product, einsum rounds identical vectors the same way in any row, which preserves ties.
            scores = np.einsum("ij,j->i", vectors[rows], query)
            top = _top_k_indices(scores, ids[rows], query_id, k)
            results.append((np.full(len(top), query_id), ids[rows[top]], scores[top]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "id", "score"]
    )


def _top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    deduped_df = (
        scores_df.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    return deduped_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _measure_probe_depths(
    entries_df: DataFrame, codebooks: Codebooks, queries: pa.Table, k: int
) -> np.ndarray:
    """Find the queries' true neighbours by brute force and return the number of cells probed before reaching each."""
    query_ids = queries["id"].to_pylist()
    vectors = _l2_normalize(queries["vector"])

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores = (
                batch["id"].to_numpy(),
                vectors @ _l2_normalize(batch["vector"]).T,
            )
            top = [
                _top_k_indices(row, ids, query_id, k)
                for row, query_id in zip(scores, query_ids)
            ]
            query_idx = np.repeat(np.arange(len(top)), list(map(len, top)))
            rows = np.concatenate(top)
            yield pa.record_batch(
                {
                    "probe": query_idx,
                    "cell": batch["cell"].take(rows),
                    "score": scores[query_idx, rows],
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("probe").orderBy(F.desc("score"), "cell")
    )
    ranked_df = entries_df.mapInArrow(
        exact_search, "probe long, cell long, score double"
    ).withColumn("rank", rank)
    ground_truth = (
        ranked_df.filter(F.col("rank") <= k)
        .groupBy("probe")
        .agg(F.collect_list("cell"))
        .collect()
    )
    return np.array(
        [
            n
            for i, cells in ground_truth
            for n in codebooks.cells_before(vectors[i], np.array(cells))
        ]
    )
