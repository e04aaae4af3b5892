"""Readers with declared schemas, ingest jobs and table writers."""
