"""Readers and writers."""

from kestrel.sources.files import (
    read_csv,
    read_json,
    read_parquet,
    read_table,
    read_text,
    write_csv,
    write_json,
    write_parquet,
    write_text,
)

__all__ = [
    "read_csv",
    "read_json",
    "read_parquet",
    "read_table",
    "read_text",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_text",
]
