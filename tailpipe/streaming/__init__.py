"""Structured Streaming jobs: incremental file ingestion, streaming cleaning
and streaming emission aggregates, each restartable from a checkpoint."""
