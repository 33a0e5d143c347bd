"""Structured Streaming versions of the ingest and the outputs derived from it."""
