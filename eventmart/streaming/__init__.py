"""Structured Streaming jobs: continuous Bronze ingestion and the streams
that keep Silver, metrics and marts current from it."""
