"""Sources: input tables with declared schemas and the live paged service."""

from statsilo.sources.tables import read_stored, read_table, table_path

__all__ = ["read_stored", "read_table", "table_path"]
