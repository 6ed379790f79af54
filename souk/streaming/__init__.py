"""Incremental versions of the metrics, and the incremental item ingest."""
