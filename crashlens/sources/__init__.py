"""Table contracts, loaders, writers and session settings for the crash tables."""

from crashlens.sources.tables import (
    LOGICAL_TABLES,
    PARQUET_FILES,
    TABLE_SCHEMAS,
    CrashTables,
    MissingKeyColumnError,
    crash_tables,
    load_config,
    load_configured_tables,
    loaded_row_counts,
    parquet_folder_config,
    read_table,
    schema_of,
)

__all__ = [
    "LOGICAL_TABLES",
    "PARQUET_FILES",
    "TABLE_SCHEMAS",
    "CrashTables",
    "MissingKeyColumnError",
    "crash_tables",
    "load_config",
    "load_configured_tables",
    "loaded_row_counts",
    "parquet_folder_config",
    "read_table",
    "schema_of",
]
