"""Continuous ingestion of landed extract files with Structured Streaming."""
