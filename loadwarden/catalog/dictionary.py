"""Data dictionaries describing each table's column types, primary key and DDL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    lower,
    nullifzero,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
)

from loadwarden.catalog.snapshot import OBJECT_KEY_COLUMNS, TABLE, VIEW, CatalogSnapshot
from loadwarden.functions.audit import AUDIT_COLUMNS, names_audit_column
from loadwarden.functions.datatypes import (
    declared_type,
    max_chars,
    nullability_clause,
    format_sized_type,
    spark_type,
)
from loadwarden.functions.names import matches_name
from loadwarden.operators.joins import union_by_name
from loadwarden.sources import summary_table
from loadwarden.warehouse import Warehouse
from loadwarden.warehouse.properties import parse_table_definition

# Maps catalog column names to data dictionary column names.
_COLUMN_ALIASES = {
    "column_id": "ColumnOrdinal",
    "type_name": "DataTypeName",
    "max_length": "DataTypeLength",
    "precision": "DataTypePrecision",
    "scale": "DataTypeScale",
    "collation_name": "ColumnCollation",
    "is_nullable": "ColumnNullable",
    "key_ordinal": "PrimaryKeyColumnOrdinal",
}


def is_required(force_nullability: Column | bool) -> Column:
    """Return whether a column is NOT NULL in a mirror. ``force_nullability`` makes all non-key columns nullable."""
    return col("key_ordinal").isNotNull() | ~(
        lit(force_nullability) | col("is_nullable")
    )


def get_columns_with_known_type(
    snapshot: CatalogSnapshot, objects: DataFrame
) -> DataFrame:
    """Return the columns of ``objects`` that have a known type and can therefore be declared in DDL."""
    return snapshot.columns_of(objects).filter(col("type_name").isNotNull())


def schema_dictionary(
    snapshot: CatalogSnapshot,
    schema: str | None = None,
    name: str | None = None,
    force_nullability: bool = True,
) -> DataFrame:
    """Return one row per column of the objects matching ``schema`` and ``name`` in any database. ``None`` matches all.

    If ``name`` is given, object ids are looked up first to enable file skipping on the much larger tables.
    """
    objects = _filter_by_name(
        _filter_by_name(snapshot.objects_in_schemas(), "SchemaName", schema),
        "ObjectName",
        name,
    )
    if name is not None:
        snapshot = snapshot.narrowed_to(objects.select(OBJECT_KEY_COLUMNS))
    return get_columns_with_known_type(snapshot, objects).select(
        *OBJECT_KEY_COLUMNS,
        "SchemaName",
        "ObjectName",
        "ColumnName",
        *(col(source).alias(alias) for source, alias in _COLUMN_ALIASES.items()),
        declared_type(is_required(force_nullability)).alias("DDLDataType"),
    )


def column_dictionary(
    snapshot: CatalogSnapshot,
    database: str | None = None,
    schema: str | None = None,
    name: str | None = None,
    force_nullability: bool = True,
) -> DataFrame:
    """Return ``schema_dictionary`` with database names instead of ids, optionally filtered to one database."""
    databases = _filter_by_name(snapshot.databases(), "DbName", database).select(
        "database_id", "DbName"
    )
    if database is not None:
        snapshot = snapshot.narrowed_to(databases.select("database_id"))
    columns = schema_dictionary(snapshot, schema, name, force_nullability)
    return databases.join(columns, "database_id").drop(*OBJECT_KEY_COLUMNS)


def _filter_by_name(df: DataFrame, name_column: str, name: str | None) -> DataFrame:
    return df if name is None else df.filter(matches_name(name_column, name))


def build_column_lists(snapshot: CatalogSnapshot) -> DataFrame:
    """Build comma-separated lists of column definitions and key, non-key and load columns per table or view.

    List size is bounded by the source system's column limit. Columns are aggregated before the object and
    key joins, so they are shuffled once and those joins process one row per table.
    """
    column_struct = struct(
        "column_id", col("ColumnName").alias("name"), format_sized_type().alias("type")
    )
    tables = (
        snapshot.typed_columns()
        .filter(col("type_name").isNotNull())
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(sort_array(collect_list(column_struct)).alias("columns"))
        .join(snapshot.objects(TABLE, VIEW), OBJECT_KEY_COLUMNS, "left_semi")
        .join(snapshot.primary_keys(), OBJECT_KEY_COLUMNS, "left")
    )

    def get_key_ordinal(column: Column) -> Column:
        return try_element_at("ordinals", column["column_id"])

    def format_definition(column: Column) -> Column:
        return concat_ws(
            " ",
            column["name"],
            column["type"],
            nullability_clause(get_key_ordinal(column).isNotNull()),
        )

    columns = col("columns")
    key_columns = transform(
        F.filter(columns, lambda column: get_key_ordinal(column).isNotNull()),
        lambda column: struct(get_key_ordinal(column), column.alias("item")),
    )
    column_lists = {
        "definitions": transform(columns, format_definition),
        "key_columns": sort_array(key_columns)["item"]["name"],
        "other_columns": F.filter(
            columns, lambda column: get_key_ordinal(column).isNull()
        )["name"],
        "load_columns": concat(
            F.filter(columns["name"], lambda name: ~names_audit_column(name)),
            lit(list(AUDIT_COLUMNS)),
        ),
    }
    return tables.select(
        *OBJECT_KEY_COLUMNS,
        *(array_join(items, ",").alias(alias) for alias, items in column_lists.items()),
    )


def build_type_mapping(snapshot: CatalogSnapshot) -> DataFrame:
    """Map each column to its Spark type and max length in a mirror. A null type means it cannot be mirrored as is."""
    return snapshot.typed_columns().select(
        *OBJECT_KEY_COLUMNS,
        "column_id",
        "type_name",
        spark_type().alias("target_type"),
        max_chars().alias("max_chars"),
    )


def list_warehouse_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the tables in the warehouse's catalog, with lowercase names.

    Runs one catalog query per schema. Spark then parses each table's metadata and explodes it into one row per column.
    """
    spark = warehouse.spark
    information = col("information")
    empty_df = summary_table(
        spark,
        [],
        "namespace string, tableName string, isTemporary boolean, information string",
    )
    metadata = union_by_name(
        empty_df,
        *(
            spark.sql(f"SHOW TABLE EXTENDED IN {name} LIKE '*'")
            for name in warehouse.databases()
        ),
    )
    column_names = regexp_extract_all(
        information, lit(r"(?m)^ \|-- (.*): [^:]* \(nullable = \w+\)$"), 1
    )
    columns = (
        metadata.filter(~col("isTemporary"))
        .repartition("namespace", "tableName")
        .withColumn("definition", parse_table_definition(information))
        .select(
            "namespace",
            "tableName",
            "definition.*",
            posexplode(column_names).alias("place", "column_name"),
        )
    )
    namespace_schema = substr("namespace", lit(len(f"{warehouse.name}__") + 1))
    return columns.select(
        lower(coalesce(col("name")[0], namespace_schema)).alias("schema_name"),
        lower(coalesce(col("name")[1], "tableName")).alias("table_name"),
        (col("place") + 1).alias("column_no"),
        lower("column_name").alias("column_name"),
        nullifzero(array_position("table.key", col("column_name")))
        .cast("int")
        .alias("key_ordinal"),
        coalesce(try_element_at("rules", "column_name")["required"], lit(False)).alias(
            "required"
        ),
    )
