"""Continuous ingestion of the feeds."""
