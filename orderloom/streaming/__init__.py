"""Structured Streaming versions of the ingest, dedupe and running reports."""
