"""Connected components, each labelled by its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.hashing import mix_hash64
from meancross.scratch import materialize
from meancross.series import require_positive

EDGES_PER_BLOCK = 10_000


def find_connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in an edge list (`a`, `b`) with its `component`, the smallest node id it can reach.

    Runs randomised star contraction until no edges remain. Each iteration removes a roughly constant fraction of the
    nodes, even on a long path. A task processes at most `links_per_block` edges at a time, regardless of node degree.
    Duplicate edges count once; self-loops and edges with a null endpoint are ignored.
    """
    require_positive(links_per_block=links_per_block)
    centres = _find_component_centres(
        materialize(edges.filter(F.col("a") != F.col("b")).select("a", "b")),
        links_per_block,
        seed=0,
    )
    component_ids = materialize(
        centres.groupBy("centre").agg(F.min("node").alias("component"))
    )
    return materialize(
        centres.join(component_ids, "centre").select("node", "component")
    )


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node reachable via undirected edges (`src[i]`, `dst[i]`)."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _find_component_centres(
    edges: DataFrame, links_per_block: int, seed: int
) -> DataFrame:
    """Map each `node` in a materialized edge list to `centre`, the representative node of its component."""
    stars = materialize(_contract_stars(edges, links_per_block, seed))
    for endpoint in "ab":
        edges = (
            edges.join(stars.toDF(endpoint, "star"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("star", endpoint)
        )
    ordered_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    contracted_edges = materialize(
        edges.filter(F.col("a") != F.col("b")).select(*ordered_endpoints).distinct()
    )
    if contracted_edges.isEmpty():
        return stars
    star_to_centre = _find_component_centres(
        contracted_edges, links_per_block, seed + 1
    ).toDF("star", "centre")
    joined = stars.toDF("node", "star").join(star_to_centre, "star", "left")
    return materialize(
        joined.select("node", F.coalesce("centre", "star").alias("centre"))
    )


def _contract_stars(edges: DataFrame, links_per_block: int, seed: int) -> DataFrame:
    """Assign each `node` a `centre`: the node with the lowest seeded hash reachable within any one block of edges."""

    def find_local_centres(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, links_per_block):
                block = batch.slice(start, links_per_block)
                endpoints = np.concatenate([block["a"], block["b"]])
                hashes = mix_hash64(endpoints.view(np.uint64) + mix_hash64(seed)).view(
                    np.int64
                )
                unique_hashes, first_indices, ranks = np.unique(
                    hashes, return_index=True, return_inverse=True
                )
                nodes = endpoints[first_indices]
                labels = label_local_components(len(unique_hashes), *np.split(ranks, 2))
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "centre": nodes[labels],
                        "draw": unique_hashes[labels],
                    }
                )

    candidates = edges.mapInArrow(
        find_local_centres, "node long, centre long, draw long"
    )
    return candidates.groupBy("node").agg(F.min_by("centre", "draw").alias("centre"))
