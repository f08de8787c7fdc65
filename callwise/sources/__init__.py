"""Sources and sinks: declared-schema table loading, CSV files and experiment logs."""

from callwise.sources.tables import SCHEMAS, load, table_path

__all__ = ["SCHEMAS", "load", "table_path"]
