"""Incremental ingestion of extract files as they arrive."""
