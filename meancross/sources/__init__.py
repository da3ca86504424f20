"""Bar data sources: stored tables, CSV files and raw lines, synthetic data, and table replays."""
