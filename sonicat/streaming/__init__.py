"""Structured Streaming jobs: topic ingestion and running reports."""
