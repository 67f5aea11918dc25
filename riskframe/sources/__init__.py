"""Table schemas, readers and writers."""

from riskframe.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
