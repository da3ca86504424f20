"""Mix sources to target weights using hierarchical token budgets.

The corpus is a tree with levels such as domain, language and source. The token budget is allocated top-down in
proportion to sibling weights. A node that cannot fill its share is capped at its capacity, and the shortfall goes to
its siblings; it reaches an ancestor's siblings only when that whole subtree is exhausted. Each leaf then samples its
documents epoch by epoch, with a different seeded order per epoch, until its budget is met.

Only ids and token counts are sorted, and only within the hash slice that contains each leaf's budget cutoff.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meancross.llm.frames import broadcast_if_small, unique_column_name
from meancross.scratch import materialize
from meancross.series import require_positive

ROWS_PER_SLICE = 10_000
MIN_SLICE_BITS = 6


@dataclass(frozen=True)
class MixtureConfig:
    """The hierarchy, weights and token budget of a data mixture.

    `levels` lists the hierarchy columns from the top down. `weights` maps a node's path, such as ("web", "en"),
    to its weight relative to its siblings; unlisted nodes default to 1, and nodes with weight 0 are never sampled.
    The budget is `tokens` or, if None, `share` times the corpus size. A document appears at most `max_epochs` times.
    """

    levels: tuple[str, ...]
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(levels=len(self.levels), max_epochs=self.max_epochs)
        if not all(
            0 <= value < math.inf
            for value in (self.tokens or 0, self.share, *self.weights.values())
        ):
            raise ValueError(
                "the budget and the weights must be finite and not negative"
            )
        if not all(0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(
                f"every weight needs a path of 1 to {len(self.levels)} names"
            )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column,
    doc_id: str = "doc_id",
    epoch: str = "epoch",
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per zero-based `epoch` in which they appear.

    Documents are never truncated: the one that crosses a leaf's budget is the last one included. Null is treated as
    an ordinary value in both hierarchy columns and ids. Null or negative `tokens` count as 0; such a document is
    included if it sorts before the budget cutoff. Rows with the same leaf and id tie in the order, and are included
    or excluded together. If the corpus cannot fill the budget, all of it is repeated `max_epochs` times. Empty input
    returns no rows.
    """
    leaf = F.array(*(F.col(level).cast("string") for level in config.levels))
    token_count = F.greatest(tokens.cast("long"), F.lit(0))
    token_counts = materialize(
        docs.select(
            leaf.alias("leaf"), F.col(doc_id).alias("id"), token_count.alias("tokens")
        )
    )
    leaf_totals = materialize(
        token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    n_epochs = F.expr("budget div supply").alias("epochs")
    remainder = (F.col("budget") % F.col("supply")).alias("rest")
    quotas = materialize(
        allocate_leaf_budgets(leaf_totals, config).select("leaf", n_epochs, remainder)
    )
    cutoffs = quotas.join(
        _compute_sampling_cutoffs(token_counts, quotas, config.seed), "leaf", "left"
    )

    name = unique_column_name(docs, "stop")
    cutoff = F.col(name)
    lookup = materialize(cutoffs.select(F.struct("*").alias(name)))
    in_last_epoch = (
        _draw(F.col(doc_id), cutoff["epochs"], config.seed) <= cutoff["last_draw"]
    )
    n_copies = (cutoff["epochs"] + F.when(in_last_epoch, 1).otherwise(0)).cast("int")
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    return (
        docs.join(broadcast_if_small(lookup), leaf == cutoff["leaf"])
        .withColumn(epoch, F.explode(epochs))
        .drop(name)
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a `budget` for each `leaf` path given its token `supply`. Drop leaves with zero supply or a zero weight."""
    total_budget = config.tokens
    if total_budget is None:
        total_budget = config.share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
    depths = range(1, len(config.levels) + 1)
    eligible = leaf_totals.filter(
        F.least("supply", *(_weight(F.slice("leaf", 1, d), d, config) for d in depths))
        > 0
    )

    budgets = None
    for depth in depths:
        nodes = (
            eligible.groupBy(F.slice("leaf", 1, depth).alias("node"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "weight": _weight(F.col("node"), depth, config),
                }
            )
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("inherited", F.lit(float(total_budget)))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "inherited"), "parent")
            )
    return eligible.join(budgets.toDF("leaf", "budget"), "leaf").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _weight(node: Column, depth: int, config: MixtureConfig) -> Column:
    configured_weights = [
        F.when(
            node == F.array(*(F.lit(name).cast("string") for name in path)),
            float(weight),
        )
        for path, weight in config.weights.items()
        if len(path) == depth
    ]
    return F.coalesce(*configured_weights, F.lit(1.0))


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capping each at its capacity (water-filling).

    Siblings saturate in ascending order of capacity per weight. Assuming all earlier siblings are saturated gives a
    candidate rate of tokens per unit weight for the remaining ones. The actual rate is the largest candidate.
    """
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    preceding_capacity = F.zeroifnull(
        F.sum("capacity").over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_weight = F.sum("weight").over(desc_window)
    rates = nodes.withColumn(
        "rate", (F.col("inherited") - preceding_capacity) / remaining_weight
    )
    return rates.select(
        "node",
        F.least("capacity", F.max("rate").over(siblings) * F.col("weight")).alias(
            "budget"
        ),
    )


def _draw(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Return the seeded hash used as a document's sort key within an epoch."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _compute_sampling_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the inclusive hash cutoff, `last_draw`, for each leaf whose final epoch is partial."""
    slice_bits = max(
        MIN_SLICE_BITS, (token_counts.count() // ROWS_PER_SLICE).bit_length()
    )
    hashed_docs = (
        token_counts.join(broadcast_if_small(quotas), "leaf")
        .withColumn("draw", _draw(F.col("id"), F.col("epochs"), seed))
        .withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    )
    boundary_slices = materialize(_find_budget_boundary(hashed_docs, "slice"))
    boundary_docs = hashed_docs.drop("rest").join(
        broadcast_if_small(boundary_slices), ["leaf", "slice"]
    )
    return _find_budget_boundary(boundary_docs, "draw").select(
        "leaf", F.col("draw").alias("last_draw")
    )


def _find_budget_boundary(hashed_docs: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's `order_col` value where cumulative tokens reach `rest`, and the budget left for that value."""
    totals = hashed_docs.groupBy("leaf", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining.filter(F.col("rest").between(1, F.col("tokens"))).select(
        "leaf", order_col, "rest"
    )
