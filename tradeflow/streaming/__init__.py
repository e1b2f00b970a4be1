"""Continuous jobs on Structured Streaming: ingest, enrichment, wall-clock bars, consumers."""
