"""Structured Streaming jobs: feed ingest, running payment measures and arrival monitoring."""
