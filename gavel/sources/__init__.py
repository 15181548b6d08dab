"""Sources and sinks: declared schemas, Parquet tables, CSV snapshots, JDBC."""

from gavel.sources.schemas import SOURCE_SCHEMAS
from gavel.sources.tables import Sources, load_sources, read_table

__all__ = ["SOURCE_SCHEMAS", "Sources", "load_sources", "read_table"]
