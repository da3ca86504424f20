"""Helpers for sorting, joining, aggregating and repartitioning by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.session import get_shuffle_partitions

ROWS_PER_TASK_CONF = "spark.meancross.rowsPerTask"
ROWS_PER_TASK = 500_000


def sort_key(order: Sequence[str]) -> Column:
    """Combine the `order` columns into a single sort key with the same ordering."""
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_key_aggregates(
    rows: DataFrame, source_df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Join per-key aggregates of `source_df` onto `rows`, or add global aggregates if `keys` is empty."""
    if not keys:
        return rows.withColumns(
            {name: source_df.agg(expr).scalar() for name, expr in agg_exprs.items()}
        )
    aggregates = source_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return null_safe_join(rows, aggregates, keys)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order`, which must be unique within each key."""
    latest_values = [
        F.max_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and return the partition count that bounds rows per task, or 0 if a default shuffle suffices."""
    spark = rows.sparkSession
    n_partitions = math.ceil(
        rows.count() / int(spark.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
    )
    return (
        n_partitions
        if n_partitions
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else 0
    )


def partial_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate by key. If `tasks` is set, also group by input partition so that a hot key cannot overload a task."""
    if not tasks:
        return rows.groupBy(*keys).agg(*agg_exprs)
    salted = rows.withColumn("_source", F.spark_partition_id()).repartition(
        tasks, *keys, "_source"
    )
    return salted.groupBy(*keys, "_source").agg(*agg_exprs).drop("_source")


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by key ahead of a step that is compute-heavy relative to its shuffle size.

    Adaptive query execution coalesces partitions by size in bytes. This is allowed only when there are more shuffle
    partitions than cores, since it would otherwise leave cores idle. If set, `tasks` fixes the partition count.
    """
    if tasks:
        return rows.repartition(tasks, *keys)
    spark = rows.sparkSession
    tasks = get_shuffle_partitions(spark)
    return (
        rows.repartition(*keys)
        if tasks > spark.sparkContext.defaultParallelism
        else rows.repartition(tasks, *keys)
    )
