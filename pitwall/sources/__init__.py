"""Sources: declared schemas, typed file readers and raw-zone listings."""

from pitwall.sources import schemas
from pitwall.sources.readers import (
    scan,
    scan_csv_typed,
    scan_csv_untyped,
    scan_json_lines,
    scan_json_multiline,
    scan_parquet,
    scan_table,
)

__all__ = [
    "schemas",
    "scan",
    "scan_csv_typed",
    "scan_json_lines",
    "scan_json_multiline",
    "scan_parquet",
    "scan_table",
]
