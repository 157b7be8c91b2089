"""Readers: raw tables or text files in, typed rows (and rejected rows) out."""

from tallyspark.sources.tables import read_table, table_path
from tallyspark.sources.lines import (
    read_text_lines, read_csv_lines, read_typed_csv, read_delimited, read_centroids_csv, read_lookup,
)
from tallyspark.sources.access_log import log_fields, parse_access_log, weblog_rejected_lines
from tallyspark.sources.orders import (
    drop_order_headers, parse_order_records, order_records_quarantine, valid_orders, channel_key,
)
from tallyspark.sources.catalog import classify_catalog_lines, parse_catalog_lines, catalog_rejected_lines
from tallyspark.sources.visits import parse_site_visits, site_visits_rejected_rows

__all__ = [
    "read_table", "table_path", "read_text_lines", "read_csv_lines", "read_typed_csv", "read_delimited", "read_centroids_csv", "read_lookup",
    "log_fields", "parse_access_log", "weblog_rejected_lines",
    "drop_order_headers", "parse_order_records", "order_records_quarantine", "valid_orders", "channel_key",
    "classify_catalog_lines", "parse_catalog_lines", "catalog_rejected_lines",
    "parse_site_visits", "site_visits_rejected_rows",
]
