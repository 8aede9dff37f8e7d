"""Structured Streaming ingestion of the raw feed and running totals over it."""
