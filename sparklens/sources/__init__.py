"""Declared schemas, readers and writers."""

from .schemas import MARKET_TABLES, PRODUCT_TABLES, RAW_SCHEMAS, RAW_TABLES, SALES_TABLES
from .sinks import run_sql, write_tables
from .tables import read_csv, read_table, read_tables, table_path

__all__ = [
    "MARKET_TABLES", "PRODUCT_TABLES", "RAW_SCHEMAS", "RAW_TABLES", "SALES_TABLES",
    "read_csv", "read_table", "read_tables", "run_sql", "table_path", "write_tables",
]
