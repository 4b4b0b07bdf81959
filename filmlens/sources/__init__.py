"""Sources and sinks: Parquet tables, CSV exports, keyword file selection."""

from filmlens.sources.csv_io import list_files_by_keyword, scan_by_keyword, scan_csv, write_csv
from filmlens.sources.tables import fresh_dir, read_table, shared_dir

__all__ = ["fresh_dir", "list_files_by_keyword", "read_table", "scan_by_keyword", "scan_csv", "shared_dir", "write_csv"]
