"""Incremental ingestion: idempotent loads and a Structured Streaming job."""
