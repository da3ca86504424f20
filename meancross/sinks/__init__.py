"""Output sinks: Parquet tables, incremental stores, CSV and text files, and scratch storage."""
