"""Structured Streaming ingestion of workbooks and wearable exports as they land."""
