"""Readers and writers."""

from kiln.sources.readers import (
    from_rows,
    read_avro,
    read_csv,
    read_documents,
    read_jdbc,
    read_lines,
    read_parquet,
    read_table,
    table_files,
)
from kiln.sources.writers import (
    write_csv,
    write_csv_by,
    write_jdbc,
    write_json,
    write_report,
    write_snapshot,
)

__all__ = [
    "from_rows", "read_avro", "read_csv", "read_documents", "read_jdbc",
    "read_lines", "read_parquet", "read_table", "table_files", "write_csv", "write_csv_by",
    "write_jdbc", "write_json", "write_report", "write_snapshot",
]
