"""Readers for the input tables and text files."""

from txmine.sources.tables import read_table, read_table_jdbc

__all__ = ["read_table", "read_table_jdbc"]
