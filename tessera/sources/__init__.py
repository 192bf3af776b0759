"""Table readers with explicit schemas, wire-format parsers and stream feeds."""

from tessera.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
