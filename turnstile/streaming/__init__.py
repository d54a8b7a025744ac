"""Incremental ingest of landed extract files with Structured Streaming."""
