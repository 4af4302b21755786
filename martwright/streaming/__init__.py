"""Structured Streaming jobs that ingest extracts and tracker events from landing directories."""
