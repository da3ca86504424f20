"""Parquet tables with idempotent, exactly-once batch writes.

Each batch is written to a hidden staging directory and committed by renaming it to `batch_no=N`. Readers never
see a partial write, a failed run needs no rollback, and a retried batch is detected by its batch number.
This requires a file system with atomic directory renames and a single writer per table at a time.

A table instance deletes only the batches it wrote. Obsolete batches from earlier runs are listed by `leftovers`.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from meancross.folders import Folder
from meancross.operators.keys import null_safe_join, repartition_by_keys

BATCH_PREFIX = "batch_no="
# Parquet readers ignore names that start with an underscore.
SUPERSEDED_PREFIX = "_superseded-"
CHANGE_PREFIX = "_change-"
CHANGES = "_changes"
HISTORY = "_history"
PENDING_PREFIX = "_pending-"
PARTITION_COLUMN = "part"
REVISION, PARTIAL_MARKER = "revision", "_PARTIAL"
BATCHES_PER_FOLD = 16


class BatchTable:
    """A directory of numbered batches that share one schema."""

    shows_only_latest = False

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = Folder(spark, path)
        self._written_here: set[int] = set()

    def has(self, batch_no: int) -> bool:
        """Return whether the batch exists in the table."""
        return self.folder.holds(_batch_name(batch_no))

    def batch_names(self, before: int | None = None) -> dict[int, str]:
        """Map batch numbers to directory names in ascending order, optionally only for batches below `before`."""
        prefixes = BATCH_PREFIX, SUPERSEDED_PREFIX
        batches = sorted(
            (int(name.removeprefix(p)), name)
            for p in prefixes
            for name in self.folder.names(f"{p}*")
        )
        return {
            number: name
            for number, name in batches
            if before is None or number < before
        }

    def batch_numbers(self) -> list[int]:
        """Return the table's batch numbers in ascending order."""
        return list(self.batch_names())

    def discard(self, batch_numbers: Iterable[int]) -> None:
        """Delete the given batches, skipping any that this instance did not write."""
        names = self.batch_names()
        for number in self._written_here.intersection(batch_numbers):
            self.folder.remove(names[number])
            self._written_here.remove(number)

    def _commit(
        self,
        batch_no: int,
        writers: dict[str, DataFrameWriter],
        markers: Iterable[str] = (),
    ) -> None:
        """Stage and commit a new batch. `writers` is keyed by subdirectory, with an empty key for the batch root."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        for subdir, writer in writers.items():
            writer.parquet(self.folder.child(f"{staging_dir}/{subdir}"))
        for marker in markers:
            self.folder.touch(f"{staging_dir}/{marker}")
        self._show(staging_dir, batch_no)
        self._written_here.add(batch_no)

    def _show(self, staging_dir: str, batch_no: int) -> None:
        if self.shows_only_latest:
            self._hide_shown()
        self.folder.rename(staging_dir, _batch_name(batch_no))

    def _hide_shown(self) -> None:
        for name in self.folder.names(f"{BATCH_PREFIX}*"):
            self.folder.rename(
                name, SUPERSEDED_PREFIX + name.removeprefix(BATCH_PREFIX)
            )

    def _commit_once(self, batch_no: int, df: DataFrame) -> None:
        if not self.has(batch_no):
            self._commit(batch_no, {"": self._writer(df)})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.fieldNames()).write

    def _read(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self.folder.child, names))


class AppendTable(BatchTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        self._commit_once(batch_no, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below `before`."""
        return self._read(self.batch_names(before).values())


class PartitionedTable(AppendTable):
    """An append-only table with each batch partitioned by `part`, a low-cardinality integer column.

    Jobs can prune partitions when reading earlier batches. Partition directories are listed once per run.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, part: Column
    ):
        super().__init__(spark, path, schema)
        self._part = part.alias(PARTITION_COLUMN)
        self._batches_of_part: dict[int, set[int]] | None = None

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        super().append(batch_no, df)
        if self._batches_of_part is not None:
            self._note_folders(_batch_name(batch_no))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in `df`."""
        return {
            row[PARTITION_COLUMN] for row in df.select(self._part).distinct().collect()
        }

    def read_parts(
        self,
        parts: Iterable[int],
        batch_filter: Callable[[int], bool] = lambda batch_no: True,
    ) -> DataFrame:
        """Read the given partitions from the batches whose numbers satisfy `batch_filter`."""
        if self._batches_of_part is None:
            self._batches_of_part = defaultdict(set)
            self._note_folders(f"{BATCH_PREFIX}*")
        matches = (
            (number, part)
            for part in parts
            for number in self._batches_of_part[part]
            if batch_filter(number)
        )
        return self._read(
            f"{_batch_name(number)}/{PARTITION_COLUMN}={part}"
            for number, part in matches
        )

    def _note_folders(self, batch_glob: str) -> None:
        for name in self.folder.names(f"{batch_glob}/{PARTITION_COLUMN}=*"):
            batch_no, part = (
                int(segment.partition("=")[2]) for segment in name.split("/")
            )
            self._batches_of_part[part].add(batch_no)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _partitioned_writer(df.select(*self.schema.fieldNames(), self._part))


class SnapshotTable(BatchTable):
    """Internal job state, stored as one full snapshot per batch. The previous snapshot is retained for retries."""

    def replace(self, batch_no: int, df: DataFrame) -> None:
        """Overwrite the table with `df` unless the batch is already committed."""
        self._commit_once(batch_no, df)
        self.discard(self.batch_numbers()[:-2])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch `before`."""
        return self._read(list(self.batch_names(before).values())[-1:])


class PublishedTable(SnapshotTable):
    """A snapshot table for downstream consumers that exposes only its current version to Parquet readers.

    The old version is hidden just before the new one is published, so readers may see no version but never two.
    """

    shows_only_latest = True

    def leftovers(self) -> list[str]:
        """Return the paths of obsolete versions that their owner can delete."""
        return [
            self.folder.child(name) for name in list(self.batch_names().values())[:-2]
        ]


class PartitionOverwriteTable(BatchTable):
    """A published table partitioned by `part`, where each batch overwrites only the partitions it changes.

    Unchanged partitions are moved into the new version before it is published, so Parquet readers see either a
    complete version or none. `recover` finishes a commit left pending by an interrupted run.
    """

    shows_only_latest = True

    def revise(
        self,
        batch_no: int,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the given partitions and publish a new version, unless the batch is already committed.

        `transform` may update and insert rows but not delete them, and its output must include `part`. If this
        instance did not write the current version, `transform` receives all partitions, so that files from an
        earlier run are never moved into the new version and later deleted.
        """
        self.recover()
        if self.has(batch_no):
            return
        names = self._latest()
        if max(self.batch_numbers(), default=None) in self._written_here:
            names = [
                name
                for name in self.folder.names(f"{names[0]}/{PARTITION_COLUMN}=*")
                if name.rpartition("=")[2] in parts
            ]
        self._commit(batch_no, {"": self._writer(transform(self._read(names)))})
        self.discard(self._written_here - {batch_no})

    def recover(self) -> None:
        """Complete and publish any pending version. Safe to retry after an interruption."""
        for pending_dir in self.folder.names(f"{PENDING_PREFIX}*"):
            self._hide_shown()
            for name in (
                name
                for latest in self._latest()
                for name in self.folder.names(f"{latest}/{PARTITION_COLUMN}=*")
            ):
                if not self.folder.holds(
                    target_dir := f"{pending_dir}/{name.partition('/')[2]}"
                ):
                    self.folder.rename(name, target_dir)
            self.folder.rename(
                pending_dir, BATCH_PREFIX + pending_dir.removeprefix(PENDING_PREFIX)
            )

    def read(self) -> DataFrame:
        """Read the current version. The result is valid until the next batch."""
        self.recover()
        return self._read(self._latest())

    def leftovers(self) -> list[str]:
        """Return the paths of obsolete versions that their owner can delete."""
        return [
            self.folder.child(name) for name in list(self.batch_names().values())[:-1]
        ]

    def _latest(self) -> list[str]:
        return list(self.batch_names().values())[-1:]

    def _show(self, staging_dir: str, batch_no: int) -> None:
        self.folder.rename(staging_dir, f"{PENDING_PREFIX}{batch_no}")
        self.recover()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Disable dictionary encoding for doubles: they rarely repeat, so each write would fall back to plain anyway.
        double_columns = (
            field.name for field in self.schema if field.dataType == DoubleType()
        )
        options = {
            f"parquet.enable.dictionary#{name}": False for name in double_columns
        }
        return (
            df.select(*self.schema.fieldNames(), PARTITION_COLUMN)
            .write.partitionBy(PARTITION_COLUMN)
            .options(**options)
        )


class KeyedStateTable(BatchTable):
    """Internal per-key job state, where each batch writes only the keys it updates.

    A key's state comes from the latest batch containing that key. Every `BATCHES_PER_FOLD` batches, the state is
    compacted into a full snapshot to limit the number of batches read. Without keys, every batch replaces all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._keys, self._columns = keys, self.schema.fieldNames()
        self.schema = StructType(list(self.schema)).add(REVISION, "long")

    def replace(self, batch_no: int, df: DataFrame) -> None:
        """Overwrite the state of the keys in `df` unless the batch is already committed."""
        prior_batches = self._in_force(batch_no)
        if not self.has(batch_no):
            is_partial = self._keys and 0 < len(prior_batches) < BATCHES_PER_FOLD
            if self._keys and prior_batches and not is_partial:
                unchanged_df = null_safe_join(
                    self.read(batch_no),
                    df.select(*self._keys).distinct(),
                    self._keys,
                    "left_anti",
                )
                df = unchanged_df.unionByName(df.select(*self._columns))
            writer = self._writer(df.withColumn(REVISION, F.lit(batch_no).cast("long")))
            self._commit(batch_no, {"": writer}, [PARTIAL_MARKER] if is_partial else [])
        if obsolete_batches := [
            number
            for number in self._written_here
            if number < min(prior_batches, default=0)
        ]:
            self.discard(obsolete_batches)

    def read(
        self,
        before: int | None = None,
        keys_of: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read the current state, or the state preceding batch `before`, optionally only for the keys in `keys_of`."""
        df = self._read(self._in_force(before).values())
        if self._keys:
            if keys_of is not None:
                df = null_safe_join(
                    df, keys_of.select(*self._keys).distinct(), self._keys, "left_semi"
                )
            is_current = (
                F.max(REVISION)
                .over(Window.partitionBy(*self._keys))
                .eqNullSafe(F.col(REVISION))
            )
            df = (
                repartition_by_keys(df, self._keys, num_partitions)
                .withColumn("_current", is_current)
                .filter("_current")
            )
        return df.drop(REVISION, "_current")

    def _in_force(self, before: int | None) -> dict[int, str]:
        """Return the latest full snapshot batch and the partial batches that follow it."""
        names = self.batch_names(before)
        for number in reversed(names):
            if not self.folder.holds(f"{names[number]}/{PARTIAL_MARKER}"):
                return {
                    batch_no: name
                    for batch_no, name in names.items()
                    if batch_no >= number
                }
        return names


class UpsertTable(BatchTable):
    """A keyed merge-on-read table, where an upsert writes only the incoming rows.

    Changes are appended to a hidden change log, once per ID and in any order. At read time, `resolve` reduces the
    stored rows to their current versions. `compact` merges the log into a new base snapshot, which is what external
    Parquet readers see. `part` derives a row's partition from its key, so lookups can prune partitions.
    """

    shows_only_latest = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._log = PartitionedTable(spark, self.folder.child(CHANGES), schema, part)
        self._part = part.alias(PARTITION_COLUMN)
        self._resolve = resolve

    def change_ids(self) -> list[int]:
        """Return the IDs of all applied changes in ascending order."""
        return sorted(self._folded().union(self._log.batch_numbers()))

    def has_applied(self, change_id: int) -> bool:
        """Return whether the change has already been applied."""
        markers = (f"{base}/{CHANGE_PREFIX}{change_id}" for base in self._base())
        return self._log.has(change_id) or any(map(self.folder.holds, markers))

    def upsert(self, change_id: int, changes: DataFrame) -> None:
        """Append `changes` to the change log unless `change_id` has already been applied."""
        if not self.has_applied(change_id):
            self._log.append(change_id, changes)

    def stored(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all stored rows, including superseded versions, optionally only from the given partitions."""
        compacted_ids = self._folded()
        dirs = [
            subdir for base in self._base() for subdir in (base, f"{base}/{HISTORY}")
        ]
        base_dirs = [
            name
            for subdir in dirs
            for name in self.folder.names(f"{subdir}/{PARTITION_COLUMN}=*")
        ]
        if parts is None:
            log_dirs = (
                f"{CHANGES}/{name}"
                for number, name in self._log.batch_names().items()
                if number not in compacted_ids
            )
            return self._read([*base_dirs, *log_dirs])
        base_df = self._read(
            name for name in base_dirs if int(name.rpartition("=")[2]) in parts
        )
        return base_df.union(
            self._log.read_parts(
                parts, lambda change_id: change_id not in compacted_ids
            )
        )

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally only from `parts`. The result is valid until the next compaction."""
        return self._resolve(self.stored(parts)).select(*self.schema.fieldNames())

    def compact(self, history: DataFrame | None = None) -> None:
        """Rewrite the table in a single commit, retaining the current rows and any superseded rows in `history`."""
        change_ids = self.change_ids()
        outputs = {"": self.read()} | ({} if history is None else {HISTORY: history})
        writers = {subdir: self._writer(df) for subdir, df in outputs.items()}
        self._commit(
            max(self.batch_numbers(), default=-1) + 1,
            writers,
            [f"{CHANGE_PREFIX}{i}" for i in change_ids],
        )
        self.discard(self.batch_numbers()[:-1])
        self._log.discard(change_ids)

    def leftovers(self) -> list[str]:
        """Return the paths of base snapshots and changes superseded by compaction, which their owner can delete."""
        compacted_ids = self._folded()
        old_bases = list(self.batch_names().values())[:-1]
        old_changes = [
            f"{CHANGES}/{name}"
            for number, name in self._log.batch_names().items()
            if number in compacted_ids
        ]
        return [self.folder.child(name) for name in old_bases + old_changes]

    def _base(self) -> list[str]:
        return list(self.batch_names().values())[-1:]

    def _folded(self) -> set[int]:
        markers = (
            name
            for base in self._base()
            for name in self.folder.names(f"{base}/{CHANGE_PREFIX}*")
        )
        return {int(name.rpartition(CHANGE_PREFIX)[2]) for name in markers}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _partitioned_writer(df.select(*self.schema.fieldNames(), self._part))


def _batch_name(batch_no: int) -> str:
    return f"{BATCH_PREFIX}{batch_no}"


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced to avoid small files while splitting large partitions across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN)
