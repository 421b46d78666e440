"""Reading landed tables and writing catalog tables, views and CSV."""

from shelfline.sources.tables import (
    read_source,
    publish_view,
    write_table,
    storage_root,
)
from shelfline.sources.bronze import audit_columns, new_batch_id
from shelfline.sources.csv import export_csv, read_csv_text

__all__ = [
    "read_source",
    "publish_view",
    "write_table",
    "storage_root",
    "audit_columns",
    "new_batch_id",
    "export_csv",
    "read_csv_text",
]
