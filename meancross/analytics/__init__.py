"""Reports built on the signals: backtests, market-wide analytics, data quality and approximate aggregates."""
