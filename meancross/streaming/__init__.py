"""Structured Streaming jobs. Each takes a streaming DataFrame or `Feed` and a directory, and returns a `StreamJob`.

Job state is persisted in Parquet tables under the job's directory, never in executor memory.
"""
