"""Continuous versions of the catalog ingest and the light-curve summary (Structured Streaming)."""
