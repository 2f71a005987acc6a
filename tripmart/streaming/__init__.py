"""Structured Streaming jobs: continuous ingestion, staging and monitoring of trip records."""
