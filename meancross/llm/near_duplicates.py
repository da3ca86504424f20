"""Near-duplicate detection using a chosen-path similarity join over word shingles.

1. Each text is sketched once, and texts with identical shingle sets are deduplicated to one representative.
2. The `chosen_paths` trees collect candidate matches into leaves. Only ids and signatures are shuffled.
3. Leaves with the same smallest member are grouped, so each text is fetched once per group. Each group is compared
   exhaustively on full shingle sets and emits one edge per matched member rather than one per pair.
4. A group too large for one task is hash-partitioned into blocks with two different seeds, which connects large
   clusters of near duplicates at linear cost. Members outside its largest component are then compared with all
   others, block by block, so no edge between components is missed.

Words are split on ASCII whitespace, with A-Z lowercased. Texts are never truncated.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.llm.bloom import BloomFilter
from meancross.llm.chosen_paths import ForestConfig
from meancross.llm.components import label_local_components, find_connected_components
from meancross.llm.frames import text_or_empty, unique_column_name, with_arrow_columns
from meancross.llm.shingles import ShingleSets
from meancross.llm.texts import blocks
from meancross.scratch import materialize
from meancross.series import require_positive

DEFAULT_FOREST = ForestConfig()
SHINGLE_WIDTH = 5
SHINGLES_PER_BLOCK = 1 << 19


def mark_near_duplicates(
    docs: DataFrame,
    forest: ForestConfig = DEFAULT_FOREST,
    width: int = SHINGLE_WIDTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` for each input row.

    Documents match if the Jaccard similarity of their `width`-word shingle sets is greater than or equal to the
    forest's threshold. `component_id` is the smallest id in the connected component, and `kept` is true if that is
    the row's own id. Null texts and texts with no words never match. Rows with a null id never match and are
    kept. Duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    require_positive(width=width)
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, width))
    sketch_aggs = [
        F.first(column).alias(column) for column in ("n_shingles", "signature")
    ]
    valid_sketches = sketches.filter(F.isnotnull("digest"))
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )

    components = _components(forest.leaves(distinct_sets), texts, forest, width)
    labelled = (
        sketches.select("id", "n_shingles", "digest")
        .join(
            distinct_sets.select("digest", F.col("id").alias("node")), "digest", "left"
        )
        .withColumn("node", F.coalesce("node", "id"))
        .join(components, "node", "left")
    )
    component = F.coalesce("component", "node")
    is_canonical = F.col("id").eqNullSafe(component).alias("kept")
    return labelled.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ForestConfig = DEFAULT_FOREST,
    width: int = SHINGLE_WIDTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, with all their columns.

    Rows with the same non-null id and text are deduplicated. A Bloom filter of the dropped or repeated ids lets
    nearly all other rows bypass the shuffle.
    """
    marked = mark_near_duplicates(docs, forest, width, doc_id, text).filter(
        F.isnotnull(doc_id)
    )
    id_stats = marked.groupBy(F.col(doc_id).alias("id")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    row_id = F.col(doc_id).cast("long")
    drop_id_col = unique_column_name(docs, "lost_id")
    candidates, unaffected = BloomFilter.of(duplicate_ids, F.col("id")).split(
        docs.filter(row_id.isNotNull()), row_id
    )
    drop_ids = duplicate_ids.filter(~F.col("kept")).select(
        F.col("id").alias(drop_id_col)
    )
    deduplicated = candidates.join(
        drop_ids, row_id == F.col(drop_id_col), "left_anti"
    ).dropDuplicates([doc_id, text])
    return unaffected.union(deduplicated).union(docs.filter(row_id.isNull()))


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle count, signature and set `digest`. The digest is null for a null id or empty set."""

    def sketch(block: pa.Array) -> list:
        sets = ShingleSets.of(block, width)
        return [
            sets.sizes,
            pa.array(sets.digests()),
            pa.array([sig.tobytes() for sig in sets.signatures()]),
        ]

    sketches = with_arrow_columns(
        texts, ["text"], "n_shingles long, digest binary, signature binary", sketch
    )
    is_valid = F.isnotnull("id") & (F.col("n_shingles") > 0)
    return sketches.select(
        "id",
        "n_shingles",
        F.when(is_valid, F.col("digest")).alias("digest"),
        "signature",
    )


def _components(
    leaves: DataFrame, texts: DataFrame, forest: ForestConfig, width: int
) -> DataFrame:
    """Return the connected components (`node`, `component`) formed by similarity edges within the leaf groups."""
    load = F.greatest(
        F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / forest.leaf_size)
    )
    members = materialize(
        leaves.distinct().select(
            "anchor", "id", F.least(load, F.lit(0.5)).alias("load")
        )
    )
    groups = materialize(
        members.groupBy("anchor").agg(F.ceil(F.sum("load")).alias("blocks"))
    )
    candidates, _ = BloomFilter.of(members, F.col("id")).split(texts, F.col("id"))

    hash_buckets = F.array(
        _hash_bucket(0, "blocks"), F.col("blocks") + _hash_bucket(1, "blocks")
    )
    tiles = F.when(F.col("blocks") > 1, hash_buckets).otherwise(F.array(F.lit(0)))
    components = find_connected_components(
        _find_similarity_edges(
            members.join(groups, "anchor"), tiles, candidates, forest, width
        )
    )

    large_groups = groups.filter(F.col("blocks") > 1)
    if large_groups.isEmpty():
        return components
    unresolved_members = _flag_minority_members(
        members.join(large_groups, "anchor"), components
    )
    extra_edges = _find_similarity_edges(
        unresolved_members, _minority_comparison_tiles(), candidates, forest, width
    )
    return find_connected_components(extra_edges.union(components.toDF("a", "b")))


def _hash_bucket(seed: int, n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "anchor", "id"), F.col(n_buckets_col))


def _flag_minority_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep multi-component groups. Flag members outside the largest as `stray`; `stray_blocks` is their block count."""
    joined = members.join(components.withColumnRenamed("node", "id"), "id", "left")
    labelled = materialize(
        joined.withColumn("component", F.coalesce("component", "id"))
    )
    largest = F.max(F.struct("load", "component"))
    unresolved = (
        labelled.groupBy("anchor", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            largest["component"].alias("largest"),
            F.ceil(F.sum("load") - largest["load"]).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    return labelled.join(materialize(unresolved), "anchor").withColumn(
        "stray", F.col("component") != F.col("largest")
    )


def _minority_comparison_tiles() -> Column:
    """Assign each member a column of grid tiles. Minority members also get a row, so they are compared with all."""
    n_columns = F.col("blocks")
    row = _hash_bucket(2, "stray_blocks")
    column = _hash_bucket(3, "blocks")
    column_tiles = F.sequence(
        column, column + (F.col("stray_blocks") - 1) * n_columns, n_columns
    )
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    return F.when(F.col("stray"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )


def _find_similarity_edges(
    members: DataFrame,
    tiles: Column,
    texts: DataFrame,
    forest: ForestConfig,
    width: int,
) -> DataFrame:
    """Compare full shingle sets per group and tile, emitting an edge from each matched member to its component root."""
    threshold = Fraction(forest.threshold).limit_denominator(1_000_000)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        parts = [
            ShingleSets.of(block["text"], width)
            for block in blocks(tile.to_batches(), "text")
        ]
        sets = ShingleSets(*map(np.concatenate, zip(*parts)))
        ids = tile["id"].to_numpy()
        roots = ids[label_local_components(len(ids), *sets.similar_pairs(threshold))]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    # Deduplicate to avoid skew: a row can have any number of duplicates, and all would hash to the same tiles.
    tiled_texts = members.join(texts.distinct(), "id").select(
        "anchor", F.explode(tiles).alias("tile"), "id", "text"
    )
    return tiled_texts.groupBy("anchor", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
