"""Table sources and sinks: declared schemas, Parquet and catalog tables, JSON lines."""

from recordflow.sources.tables import (
    read_table,
    table_read,
    table_write,
    work_dir,
    write_partitions,
)

__all__ = ["read_table", "table_read", "table_write", "work_dir", "write_partitions"]
