"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A data directory contains the tables described in the README, stored as `<name>.parquet`. Queries write only to
scratch space. Most queries have an equivalent DuckDB SQL statement, named `<QUERY>_SQL`,
which the tests use as a reference implementation.
"""
