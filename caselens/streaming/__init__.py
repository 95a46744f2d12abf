"""Structured Streaming jobs: incremental parsing, dedupe and running counts."""
