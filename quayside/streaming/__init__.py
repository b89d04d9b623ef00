"""Structured Streaming jobs: record ingestion, de-duplication, running counts and customer upserts."""
