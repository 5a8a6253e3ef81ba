"""Declared schemas, table readers and the report store."""

from segscope.sources.schemas import SCHEMAS, schema_of
from segscope.sources.tables import (
    read_table,
    read_csv_table,
    write_csv_table,
    table_path,
    stream_table,
)
from segscope.sources.store import ReportStore, cut_lineage, fingerprint, row_digest, work_root

__all__ = [
    "SCHEMAS",
    "schema_of",
    "read_table",
    "read_csv_table",
    "write_csv_table",
    "table_path",
    "stream_table",
    "ReportStore",
    "work_root",
    "cut_lineage",
    "fingerprint",
    "row_digest",
]
