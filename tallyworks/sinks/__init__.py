"""Idempotent Parquet sinks whose writes can be safely retried after a failure."""
