"""Reading the project tables, writing results, and parsing raw text lines."""

from statlake.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
