"""Readers and writers: raw CSV, CSV records held as a line table, and the
layered table store."""

from refinery.sources.csv import read_raw_csv, read_inferred_csv, parse_csv_lines, count_fields, RECORD_LINE
from refinery.sources.tables import TableStore

__all__ = ["read_raw_csv", "read_inferred_csv", "parse_csv_lines", "count_fields", "RECORD_LINE", "TableStore"]
