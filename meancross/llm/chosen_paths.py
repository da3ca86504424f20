"""Random trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each node samples one or two MinHash signature positions and routes each document to one child per position, keyed
by the document's token at that position. Nodes sample 1 / threshold positions on average, so a pair at the threshold
shares one path in expectation at every depth, while less similar pairs quickly diverge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.hashing import GOLDEN, mix_hash64
from meancross.llm.shingles import SIGNATURE_LENGTH
from meancross.llm.texts import blocks
from meancross.scratch import materialize
from meancross.series import require_positive

# Number of tree levels traversed map-side before a shuffle computes node sizes.
LEVELS_PER_PASS = 5
PATHS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for building the chosen-path forest.

    A node becomes a leaf once it has at most `leaf_size` documents, or after `passes` passes. The number of trees is
    chosen so that a pair exactly at `threshold` shares a leaf with probability `recall`, even at maximum depth.
    The false negative rate is much lower for more similar pairs and for pairs in shallower leaves.
    """

    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    passes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                f"need 0 < threshold <= 1 and 0 < recall < 1, got {self.threshold}, {self.recall}"
            )
        require_positive(leaf_size=self.leaf_size, passes=self.passes)

    @property
    def fork_rate(self) -> float:
        """The fraction of nodes that sample a second signature position."""
        return min(1.0, 1 / self.threshold - 1)

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall`, allowing for signatures that underestimate set similarity."""
        length = SIGNATURE_LENGTH
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array([float(math.comb(length, k)) for k in match_counts])
        match_pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (length - match_counts)
        )
        collision_prob = np.ones(length + 1)
        for _ in range(self.passes * LEVELS_PER_PASS):
            child_prob = collision_prob * match_counts / length
            collision_prob = child_prob + self.fork_rate * child_prob * (1 - child_prob)
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf[1:] @ (1 - collision_prob[1:]) ** num_trees <= 1 - self.recall
        )

    def leaves(self, sketches: DataFrame) -> DataFrame:
        """Return the members (`id`, `n_shingles`) of each non-singleton leaf, with the leaf's smallest id as `anchor`.

        `sketches` is a materialized DataFrame with columns `id`, `n_shingles` and `signature`.
        """
        roots = F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees))
        )
        assignments = self._descend(sketches.withColumn("nodes", roots))
        leaf_dfs = []
        for _ in range(self.passes - 1):
            oversized = assignments.filter(F.col("size") > self.leaf_size)
            if oversized.isEmpty():
                break
            leaf_dfs.append(assignments.filter(F.col("size") <= self.leaf_size))
            paths = oversized.groupBy("id").agg(F.collect_list("node").alias("nodes"))
            assignments = self._descend(sketches.join(paths, "id"))
        return reduce(DataFrame.union, leaf_dfs, assignments).select(
            "anchor", "id", "n_shingles"
        )

    def _descend(self, frontier: DataFrame) -> DataFrame:
        """Route documents `LEVELS_PER_PASS` levels down from their current `nodes` and drop singleton nodes."""

        def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "nodes", PATHS_PER_BLOCK):
                tokens = np.frombuffer(
                    b"".join(block["signature"].to_pylist()), np.uint16
                )
                row_indices = np.repeat(
                    np.arange(block.num_rows), pc.list_value_length(block["nodes"])
                )
                nodes = block["nodes"].flatten().to_numpy().view(np.uint64)
                for _ in range(LEVELS_PER_PASS):
                    row_indices, nodes = self._children(
                        tokens.reshape(-1, SIGNATURE_LENGTH), row_indices, nodes
                    )
                members = block.select(["id", "n_shingles"]).take(row_indices)
                yield members.append_column("node", pa.array(nodes.view(np.int64)))

        inputs = frontier.select("id", "n_shingles", "signature", "nodes")
        members = materialize(
            inputs.mapInArrow(expand_paths, "id long, n_shingles long, node long")
        )
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("anchor")
        )
        return materialize(
            members.join(materialize(node_stats.filter(F.col("size") > 1)), "node")
        )

    def _children(
        self, tokens: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand nodes by one level, using each node's hash bits to pick two positions and whether to use both."""
        first_pos = (nodes & 0xFFFF) % SIGNATURE_LENGTH
        second_pos = (
            first_pos + 1 + (nodes >> 16 & 0xFFFF) % (SIGNATURE_LENGTH - 1)
        ) % SIGNATURE_LENGTH
        fork_mask = nodes >> 32 < self.fork_rate * 2**32
        row_indices = np.append(row_indices, row_indices[fork_mask])
        nodes = np.append(nodes, nodes[fork_mask])
        positions = np.append(first_pos, second_pos[fork_mask])
        return row_indices, mix_hash64(
            nodes + ((positions + 1) << 16 | tokens[row_indices, positions]) * GOLDEN
        )
