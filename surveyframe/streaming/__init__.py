"""Structured Streaming versions of the person-total, flagship and estimate-upsert jobs."""
