"""Parquet tables in the Spark catalog with atomic overwrites."""

from loadwarden.warehouse.declarations import declared_columns
from loadwarden.warehouse.definitions import (
    Address,
    ColumnSpec,
    Loader,
    TableName,
    TableSpec,
)
from loadwarden.warehouse.tables import StoredTable, Warehouse

__all__ = [
    "Address",
    "ColumnSpec",
    "Loader",
    "StoredTable",
    "TableName",
    "TableSpec",
    "Warehouse",
    "declared_columns",
]
