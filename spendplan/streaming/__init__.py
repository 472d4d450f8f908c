"""Incremental (Structured Streaming) versions of the ingest and planning steps."""
