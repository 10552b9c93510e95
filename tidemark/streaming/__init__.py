"""Incremental processing of landed files with Structured Streaming."""
