"""Table writers: full overwrite, keyed upsert on month partitions, CSV export."""

from rentlake.sinks.tables import (
    delete_scratch,
    high_watermark,
    in_partitions,
    overwrite_table,
    read_table,
    table_exists,
    upsert_by_key,
    replace_partitions,
)
from rentlake.sinks.csv import export_csv, read_exported_csv
from rentlake.sinks.scratch import ShortLivedTables, scratch_folder, written

__all__ = [
    "delete_scratch", "high_watermark", "in_partitions", "overwrite_table", "read_table", "table_exists",
    "upsert_by_key", "replace_partitions", "export_csv", "read_exported_csv", "ShortLivedTables", "scratch_folder", "written",
]
