"""Discover the built-in queries in `meancross.plans` and run them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meancross import plans
from meancross.sinks.files import write_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions in the `plans` package with the signature `(spark, data_dir)`, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and write the result as a Parquet table."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query named {name}")
    return write_table(queries[name](spark, data_dir), output)
