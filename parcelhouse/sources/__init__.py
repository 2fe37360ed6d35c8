"""Sources and sinks: extract readers, the raw layer and table storage."""

from parcelhouse.sources.extracts import (
    extract_rows,
    read_csv_extract,
    read_extract_table,
    read_jdbc_extract,
    read_json_documents,
)
from parcelhouse.sources.raw import land_raw, read_raw, stamp_ingest

__all__ = [
    "extract_rows", "read_csv_extract", "read_extract_table", "read_jdbc_extract",
    "read_json_documents", "land_raw", "read_raw", "stamp_ingest",
]
