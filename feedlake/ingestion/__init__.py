"""Incremental ingestion: route and write new records, then commit the checkpoints last."""
