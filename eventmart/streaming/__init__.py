"""Structured Streaming versions of the ingest, counts, latest names, upsert and dedup."""
