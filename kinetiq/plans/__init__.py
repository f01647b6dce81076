"""Warehouse storage, load jobs, table maintenance, SQL views and folder-level jobs."""
