"""Structured Streaming jobs: restartable ingest, windowed counts and live statistics."""
