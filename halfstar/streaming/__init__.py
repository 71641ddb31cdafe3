"""Structured Streaming jobs: ingesting arriving exports, upserts and running counts."""
