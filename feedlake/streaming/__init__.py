"""Structured Streaming implementations of ingestion, the medallion layers and monitoring."""
