"""Structured Streaming versions of the ingest, upsert and windowed report jobs."""
