"""Declared schemas, readers and writers."""

from tessera.sources.readers import (
    NULL_PARTITION,
    empty_table,
    partition_folder,
    read_partition,
    read_table,
    converted,
    converts,
    scan_csv_text,
    scan_json_lines,
    scan_keyed_json,
    scan_parquet,
    table_path,
)
from tessera.sources.schemas import FEATURES, FINGERPRINT, TABLES
from tessera.sources.sinks import (
    append_parquet,
    overwrite_partitions,
    write_csv,
    write_csv_report,
    write_json_lines,
    write_parquet,
)

__all__ = [
    "FEATURES",
    "FINGERPRINT",
    "NULL_PARTITION",
    "empty_table",
    "partition_folder",
    "read_partition",
    "TABLES",
    "append_parquet",
    "overwrite_partitions",
    "read_table",
    "converted",
    "converts",
    "scan_csv_text",
    "scan_json_lines",
    "scan_keyed_json",
    "scan_parquet",
    "table_path",
    "write_csv",
    "write_csv_report",
    "write_json_lines",
    "write_parquet",
]
