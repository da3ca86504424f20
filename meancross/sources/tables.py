"""Readers for Parquet tables and bar CSV files exported by this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meancross.schemas import CSV_DIALECT

# A delivery often spans many unordered Parquet files, so allow enough for all of them to fit in one batch.
PARQUET_FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`, raising an error if it does not exist."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly appended rows from a Parquet table, oldest files first.

    If `schema` is provided, the directory may initially be empty.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read files written by `write_bar_csv`, handling quoted fields and failing on malformed records.

    Files are splittable only with `line_breaks=False`, which requires that no field contains a line break.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, multiLine=line_breaks, mode="FAILFAST")
        .csv(path)
    )
