"""Reading raw files and tables, and writing and reading the lake's layers."""

from creditlake.sources.io import (
    bronze_rows,
    export_tables,
    ingest_bronze,
    landed_csv_files,
    load_star,
    overwrite_parquet,
    parquet_view,
    read_if_written,
    read_raw_sources,
    read_table,
    scan_csv,
    scan_csv_numbered,
    table_path,
)
from creditlake.sources.lake import Lake, LakeVersions, scratch_root

__all__ = [
    "Lake",
    "LakeVersions",
    "bronze_rows",
    "read_if_written",
    "read_raw_sources",
    "read_table",
    "scan_csv",
    "scan_csv_numbered",
    "scratch_root",
    "table_path",
]
