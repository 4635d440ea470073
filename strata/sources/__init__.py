"""Readers and writers."""

from strata.sources.files import (
    CSV_QUOTING,
    scan_csv_by_header,
    scan_csv_inferred,
    scan_csv_typed,
    scan_json,
    scan_monthly,
    scan_orc,
    scan_partitioned,
    scan_text,
    sink_csv_report,
    sink_json,
    sink_orc,
    sink_parquet,
    sink_partitioned,
    sink_resized,
    sink_text,
)
from strata.sources.jdbc import scan_jdbc_ranges
from strata.sources.upsert import UpsertConflict, merge_changes, publish_version, read_versioned, upsert

__all__ = [
    "CSV_QUOTING",
    "UpsertConflict",
    "merge_changes",
    "publish_version",
    "read_versioned",
    "scan_csv_by_header",
    "scan_csv_inferred",
    "scan_csv_typed",
    "scan_jdbc_ranges",
    "scan_json",
    "scan_monthly",
    "scan_orc",
    "scan_partitioned",
    "scan_text",
    "sink_csv_report",
    "sink_json",
    "sink_orc",
    "sink_parquet",
    "sink_partitioned",
    "sink_resized",
    "sink_text",
    "upsert",
]
