"""Incremental Structured Streaming jobs. Each call processes the data added since the last run."""
