"""Source tables: declared schemas and readers."""

from monedero.sources.reader import Sources, read_sources, read_table, table_path
from monedero.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_sources", "read_table", "table_path"]
