"""Readers: Parquet tables, wearable JSON exports and .xlsx workbooks."""
from kinetiq.sources.tables import TableSet, read_table, spread

__all__ = ["TableSet", "read_table", "spread"]
