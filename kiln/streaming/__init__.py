"""Structured Streaming jobs: outbox publishing, event ingestion, incremental rollups."""
