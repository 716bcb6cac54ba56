"""Readers and writers: declared table schemas, report sinks and database import."""

from tidyframe.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
