"""Structured Streaming jobs: continuous ingest of landed pages and
incremental state kept from the observation logs read as streams."""
