"""Readers for the electricity tables: declared schemas bound by column name."""

from gridlens.sources.tables import SCHEMAS, load, read_table, require_columns

__all__ = ["SCHEMAS", "load", "read_table", "require_columns"]
