"""Structured Streaming jobs: ingest, refresh and windowed usage over a log
stored as ordered Parquet segments (or any source with the log's columns)."""
