"""Readers: raw event files in nested folders, and the layer tables."""

from eventmart.sources.raw import (
    raw_records,
    read_csv_files,
    read_json_files,
    read_parquet_files,
    infer_raw_schemas,
)
from eventmart.sources.tables import read_table, table_exists, with_file_manifest

__all__ = [
    "raw_records", "read_csv_files", "read_json_files", "read_parquet_files",
    "infer_raw_schemas", "read_table", "table_exists", "with_file_manifest",
]
