"""Structured Streaming entry points: arriving files, arrival windows, ingestion."""
