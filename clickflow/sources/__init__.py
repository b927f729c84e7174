"""Readers and writers at the edges of the jobs."""

from clickflow.sources.tables import ShopTables, read_table, table_path

__all__ = ["ShopTables", "read_table", "table_path"]
