"""Readers and writers: explicit-schema scans, CSV and Parquet sinks, tables and runs."""

from emberlens.sources.tables import (
    conform,
    load_table,
    read_csv,
    read_parquet,
    read_table,
    register,
    write_csv,
    write_parquet,
    write_partitions,
)

__all__ = [
    "conform", "load_table", "read_csv", "read_parquet", "read_table", "register", "write_csv",
    "write_parquet", "write_partitions",
]
