"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.scratch import materialize


def with_component(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` label that two nodes share if and only if a path of `edges` (`a`, `b`) connects them.

    Each iteration relabels every node with the lowest-hash label among itself and its neighbours, which
    removes a roughly constant fraction of the nodes. Even a long path therefore needs only O(log n)
    iterations, and no adjacency list is ever collected in a single task.
    """
    labelled = nodes.withColumn("component", F.col(id_col))
    for seed in count():
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(
            edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )
        if edges.isEmpty():
            break
        label_mapping = materialize(_compute_label_mapping(edges, seed))
        edges = _apply_label_mapping(
            _apply_label_mapping(edges, "a", label_mapping), "b", label_mapping
        )
        labelled = _apply_label_mapping(labelled, "component", label_mapping)
    return labelled


def _compute_label_mapping(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("draw"), F.col(col).alias("name"))
        for col in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("_old"),
            F.least(*candidates).alias("winner"),
        )
        .groupBy("_old")
        .agg(F.min("winner")["name"].alias("_new"))
    )


def _apply_label_mapping(
    df: DataFrame, column: str, label_mapping: DataFrame
) -> DataFrame:
    joined = df.join(label_mapping, F.col(column) == F.col("_old"), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
