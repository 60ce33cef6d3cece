"""Sources and sinks: shop tables, declared schemas, CSV."""

from kirana.sources.csv import read_csv_text, write_csv
from kirana.sources.tables import (BUYERS, ORDER_STATUSES, PRODUCTS, PURCHASE_LINES, PURCHASES,
                                   SHOP_TABLES, TableSpec, conform, read_table, value_rules)

__all__ = ["read_csv_text", "write_csv", "BUYERS", "ORDER_STATUSES", "PRODUCTS", "PURCHASE_LINES",
           "PURCHASES", "SHOP_TABLES", "TableSpec", "conform", "read_table", "value_rules"]
