"""Reading raw dumps and stored tables, and writing tables."""

from tarmac.sources.io import (
    RAW_TABLES,
    raw_table,
    read_csv,
    read_parquet,
    read_table,
    write_csv,
    write_table,
)

__all__ = ["RAW_TABLES", "raw_table", "read_csv", "read_parquet", "read_table", "write_csv", "write_table"]
