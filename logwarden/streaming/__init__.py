"""Structured Streaming jobs: ingest into the lake, live metrics, alerts."""
