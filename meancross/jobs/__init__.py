"""End-to-end jobs from input paths to output paths. Run them from the command line with `python -m meancross`."""
