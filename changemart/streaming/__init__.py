"""Structured Streaming jobs: change ingest and live monitors."""
