"""Referential integrity checks and cross-database schema drift detection for catalog snapshots."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from loadwarden.catalog.snapshot import (
    OBJECT_KEY_COLUMNS,
    TABLE,
    CatalogSnapshot,
    is_online,
)
from loadwarden.functions.audit import names_audit_column
from loadwarden.functions.names import fold
from loadwarden.operators.joins import lookup, union_sources

TYPE_COLUMNS = ("type_name", "max_length", "precision", "scale")


class _ForeignKey(NamedTuple):
    child: str
    parent: str
    key: list[str]


_FOREIGN_KEYS = {
    "object_without_database": _ForeignKey(
        "cat_objects", "cat_databases", ["database_id"]
    ),
    "object_without_schema": _ForeignKey(
        "cat_objects", "cat_schemas", ["database_id", "schema_id"]
    ),
    "column_without_object": _ForeignKey(
        "cat_columns", "cat_objects", OBJECT_KEY_COLUMNS
    ),
    "column_without_type": _ForeignKey(
        "cat_columns", "cat_types", ["database_id", "user_type_id"]
    ),
    "index_without_object": _ForeignKey(
        "cat_indexes", "cat_objects", OBJECT_KEY_COLUMNS
    ),
    "entry_without_index": _ForeignKey(
        "cat_index_columns", "cat_indexes", [*OBJECT_KEY_COLUMNS, "index_id"]
    ),
    "entry_without_column": _ForeignKey(
        "cat_index_columns", "cat_columns", [*OBJECT_KEY_COLUMNS, "column_id"]
    ),
}


def count_orphaned_rows(snapshot: CatalogSnapshot) -> DataFrame:
    """Count orphaned rows per database and violated foreign key. Inner joins silently drop these rows."""
    orphans = {
        violation: snapshot.table(fk.child)
        .join(snapshot.table(fk.parent), fk.key, "left_anti")
        .select(OBJECT_KEY_COLUMNS)
        for violation, fk in _FOREIGN_KEYS.items()
    }
    return (
        union_sources(orphans, "problem")
        .groupBy("database_id", "problem")
        .agg(
            count("*").alias("row_count"),
            count_distinct("object_id").alias("object_count"),
        )
    )


def get_business_columns(snapshot: CatalogSnapshot) -> DataFrame:
    """Return the non-audit columns with a normalized ``column_name`` and their type in the ``declared`` struct."""
    return (
        snapshot.typed_columns()
        .filter(~names_audit_column("ColumnName"))
        .select(
            *OBJECT_KEY_COLUMNS,
            "column_id",
            fold("ColumnName").alias("column_name"),
            struct(*TYPE_COLUMNS).alias("declared"),
        )
    )


def find_schema_drift(snapshot: CatalogSnapshot) -> DataFrame:
    """Find columns that are missing or differ in type across same-named tables in online user databases."""
    table_key = ["schema_name", "table_name"]
    tables = (
        snapshot.located_objects(TABLE)
        .filter(is_online())
        .select(
            *OBJECT_KEY_COLUMNS,
            "address.schema_name",
            col("address.object_name").alias("table_name"),
        )
    )
    shared_tables = (
        tables.groupBy(*table_key)
        .agg(count_distinct("database_id").alias("table_databases"))
        .filter(col("table_databases") > 1)
    )
    return (
        lookup(tables, shared_tables, table_key, "inner")
        .join(get_business_columns(snapshot), OBJECT_KEY_COLUMNS)
        .groupBy(*table_key, "column_name", "table_databases")
        .agg(
            count_distinct("database_id").alias("column_databases"),
            count_distinct("declared").alias("type_variants"),
        )
        .filter(
            (col("column_databases") < col("table_databases"))
            | (col("type_variants") > 1)
        )
    )
