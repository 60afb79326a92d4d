"""Table scans, declared input schemas and report sinks."""

from sparkmart.sources.tables import checked_csv, inline_rows, load_tables, read_csv, scan_table
from sparkmart.sources.sinks import write_report

__all__ = ["checked_csv", "inline_rows", "load_tables", "read_csv", "scan_table", "write_report"]
