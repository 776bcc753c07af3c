"""Structured Streaming jobs: incremental file loading and order deduplication."""
