"""Structured Streaming jobs: bronze ingest, silver sequence gaps, gold windows, summaries."""
