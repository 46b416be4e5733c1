"""Sources and sinks: declared schemas, table readers, streams and snapshot writers."""

from rollbook.sources.schemas import (
    BLOCK_FIELDS,
    DAILY_COLUMNS,
    STORE_COLUMNS,
    SUMMARY_COLUMNS,
    TABLE_DDL,
    block,
    schema_of,
)
from rollbook.sources.tables import (
    Source,
    Tables,
    new_location,
    ntz_literal,
    read_stream,
    read_table,
    single_district,
    table_path,
    temporary_tables,
    work_root,
    write_snapshot,
)

__all__ = [
    "BLOCK_FIELDS",
    "DAILY_COLUMNS",
    "STORE_COLUMNS",
    "SUMMARY_COLUMNS",
    "TABLE_DDL",
    "Source",
    "Tables",
    "block",
    "new_location",
    "ntz_literal",
    "read_stream",
    "read_table",
    "schema_of",
    "single_district",
    "table_path",
    "temporary_tables",
    "work_root",
    "write_snapshot",
]
