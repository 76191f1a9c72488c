"""Reading and writing the loan tables."""

from repaycast.sources.tables import conform, load_tables, read_table

__all__ = ["conform", "load_tables", "read_table"]
