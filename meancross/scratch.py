"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meancross.folders import Folder
from meancross.sinks.files import write_table

SHARED_DIR_CONF = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a not-yet-created path in the cluster's shared directory. It is removed when the application ends."""
    temp_dir = Folder(spark, _get_shared_dir(spark)).make_temporary(
        f"meancross-{uuid.uuid4().hex}"
    )
    return f"{temp_dir}/{name}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as a scratch table, which truncates lineage and survives executor loss.

    This also gives Spark accurate size statistics. Joins broadcast the table if it is under the broadcast
    threshold, avoiding a shuffle of the other side, and otherwise use a shuffle join that splits skewed keys.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "rows"), partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {SHARED_DIR_CONF} to a folder that all executors share")
