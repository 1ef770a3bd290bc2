"""Catalog jobs that run on the snapshot in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadwarden.catalog import audits, copies, dictionary, inventory
from loadwarden.catalog.snapshot import CatalogSnapshot

LISTED_DATABASES = "sys_core,sys_agent, finance,BILLING ,Odd]Name, ZÁSOBY,HR Portal,Archive_Old,Finance,,Nowhere,DW_Landing"


def table_inventory(
    spark: SparkSession,
    data_dir: str,
    user_only: bool = True,
    databases: str | None = None,
) -> DataFrame:
    """List the tables in all online user databases."""
    return inventory.list_tables(
        CatalogSnapshot.read(spark, data_dir), user_only, databases
    )


def table_inventory_listed(
    spark: SparkSession, data_dir: str, databases: str | None = LISTED_DATABASES
) -> DataFrame:
    """List the tables in the given online databases (comma-separated), including system databases."""
    return inventory.list_tables(
        CatalogSnapshot.read(spark, data_dir), user_only=False, databases=databases
    )


def column_dictionary(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    schema: str | None = None,
    name: str | None = None,
    force_nullability: bool = True,
) -> DataFrame:
    """List the columns in all databases with their type, primary key ordinal and DDL."""
    snapshot = CatalogSnapshot.read(spark, data_dir)
    return dictionary.column_dictionary(
        snapshot, database, schema, name, force_nullability
    )


def column_dictionary_source_nullability(
    spark: SparkSession, data_dir: str, schema: str = "dbo"
) -> DataFrame:
    """List the column DDL for one schema across all databases, preserving source NOT NULL constraints."""
    snapshot = CatalogSnapshot.read(spark, data_dir)
    return dictionary.schema_dictionary(
        snapshot, schema, force_nullability=False
    ).select(
        "database_id",
        "object_id",
        "ColumnOrdinal",
        "ObjectName",
        "ColumnName",
        "PrimaryKeyColumnOrdinal",
        "DDLDataType",
    )


def ordered_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered lists of each table's column definitions and key, non-key and load columns."""
    return dictionary.build_column_lists(CatalogSnapshot.read(spark, data_dir))


def column_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its Spark type and max length in a mirror."""
    return dictionary.build_type_mapping(CatalogSnapshot.read(spark, data_dir))


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows that reference a missing database, schema, object, type, index or column."""
    return audits.count_orphaned_rows(CatalogSnapshot.read(spark, data_dir))


def cross_database_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema drift between same-named tables in different databases."""
    return audits.find_schema_drift(CatalogSnapshot.read(spark, data_dir))


def similar_tables(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of tables with similar sets of column names."""
    return copies.find_similar_table_pairs(
        CatalogSnapshot.read(spark, data_dir), threshold
    )


def table_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with identical column names and map each to the first table in its group."""
    return copies.group_tables_by_layout(CatalogSnapshot.read(spark, data_dir))
