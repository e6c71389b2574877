"""Sources and sinks: delivered tables, delivery files and layer tables."""
from .reports import feed_lines, ports, position_reports, reports_v2, table_path
from .tables import (
    DEFAULT_FORMAT,
    SchemaMismatchError,
    broadcast_if_small,
    check_format,
    check_schema,
    existing_table,
    export_parquet,
    finish_replacement,
    read_table,
    replace_table,
    schema_differences,
    stored,
    table_schema,
    write_table,
)

__all__ = [
    "DEFAULT_FORMAT",
    "SchemaMismatchError",
    "broadcast_if_small",
    "check_format",
    "check_schema",
    "existing_table",
    "export_parquet",
    "feed_lines",
    "finish_replacement",
    "ports",
    "position_reports",
    "read_table",
    "replace_table",
    "reports_v2",
    "schema_differences",
    "stored",
    "table_path",
    "table_schema",
    "write_table",
]
