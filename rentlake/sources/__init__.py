"""Readers for the raw delivery tables and for delivered CSV files."""

from rentlake.sources.tables import RawTables, load_raw_tables, read_raw, publish_views
from rentlake.sources.csv import land_delivered_csv, read_delivered_csv

__all__ = ["RawTables", "load_raw_tables", "read_raw", "publish_views", "land_delivered_csv", "read_delivered_csv"]
