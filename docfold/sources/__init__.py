"""Sources: whole and incremental table reads, JSON logs, ingestion and layouts."""
from docfold.sources.jsonlog import (
    encode_json_log,
    parse_records,
    read_json_log,
    read_log_stream,
    split_records,
    unusable_records,
    usable_records,
)
from docfold.sources.layout import append_rows, write_clustered
from docfold.sources.tables import incremental_scan, read_jdbc_increment, read_table

__all__ = [
    "append_rows",
    "encode_json_log",
    "incremental_scan",
    "parse_records",
    "read_jdbc_increment",
    "read_json_log",
    "read_log_stream",
    "read_table",
    "split_records",
    "unusable_records",
    "usable_records",
    "write_clustered",
]
