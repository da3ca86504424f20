"""Library tests. Sample data is read from the directory specified by TEST_DATA_DIR."""
