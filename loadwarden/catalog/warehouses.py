"""Build a catalog snapshot from Spark warehouses, so inventories, data dictionaries and dry runs also cover them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from loadwarden.catalog.snapshot import (
    MAX_SYSTEM_DATABASE_ID,
    ONLINE,
    PRIMARY_KEY,
    PROCEDURE,
    TABLE,
    VIEW,
    CatalogSnapshot,
)
from loadwarden.functions.datatypes import (
    SOURCE_TYPES,
    DOUBLE_BYTE_TEXT_TYPES,
    UNLIMITED_LENGTH,
)
from loadwarden.functions.names import backticked, fold, loader_name
from loadwarden.operators.joins import lookup, union_by_name
from loadwarden.operators.ordered import with_row_number
from loadwarden.scratch import materialize
from loadwarden.sources import summary_table
from loadwarden.sources.schemas import SCHEMAS
from loadwarden.warehouse import Warehouse
from loadwarden.warehouse.properties import parse_full_table_definition

_PRIMARY_INDEX = 1
_SHOW_TABLE_SCHEMA = """
    database_id bigint, answer int, place bigint,
    namespace string, tableName string, isTemporary boolean, information string"""
_SHOW_TABLE_NAME_COLUMNS = ["namespace", "tableName"]
# Maps schema tree type names to SQL type names where they differ.
_SQL_TYPES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
}
_SCHEMA_TREE_LINE_PATTERN = (
    r"(?s)\A((?:    \|)*)-- (.*): ([^:]*?)(?: \((\w+) = \w+\))?\z"
)


def read_warehouse_snapshot(first: Warehouse, *others: Warehouse) -> CatalogSnapshot:
    """Represent each warehouse as an online user database of the same name, with its tables, keys and loaders.

    Reads metadata only; no table is scanned. Runs one catalog query per schema, and Spark parses the
    results into rows.
    """
    warehouses = dict(enumerate((first, *others), MAX_SYSTEM_DATABASE_ID + 1))
    results = (
        warehouse.spark.sql(f"SHOW TABLE EXTENDED IN {name} LIKE '*'").withColumns(
            {
                "database_id": lit(database_id),
                "answer": lit(query_index),
                "place": monotonically_increasing_id(),
            }
        )
        for database_id, warehouse in warehouses.items()
        for query_index, name in enumerate(warehouse.databases())
    )
    metadata = union_by_name(
        summary_table(first.spark, [], _SHOW_TABLE_SCHEMA), *results
    ).filter(~col("isTemporary"))
    tables = materialize(
        _parse_table_metadata(
            materialize(metadata.repartition(*_SHOW_TABLE_NAME_COLUMNS))
        )
    )
    keyed_tables = tables.filter(size("key") > 0).withColumn(
        "index_id", lit(_PRIMARY_INDEX)
    )
    columns = _columns(tables)
    type_id = row_number().over(Window.partitionBy("database_id").orderBy("type_name"))
    types = (
        columns.select("database_id", "type_name")
        .distinct()
        .withColumn("user_type_id", type_id)
    )

    def build_objects(
        df: DataFrame, id_offset: int, name: Column, object_type: Column | str
    ) -> DataFrame:
        return df.withColumns(
            {
                "object_id": col("object_id") + id_offset,
                "name": name,
                "type": lit(object_type),
            }
        )

    databases = [
        (database_id, warehouse.name, ONLINE)
        for database_id, warehouse in warehouses.items()
    ]
    catalog = {
        "cat_databases": summary_table(
            first.spark, databases, SCHEMAS["cat_databases"]
        ),
        "cat_schemas": tables.groupBy("database_id", "schema_id").agg(
            min_by("schema", "object_id").alias("name")
        ),
        "cat_types": types.withColumnRenamed("type_name", "name"),
        "cat_objects": union_by_name(
            build_objects(tables, 0, col("table"), col("type")),
            build_objects(keyed_tables, 1, col("key_name"), PRIMARY_KEY),
            build_objects(
                tables.filter(col("source") != ""), 2, loader_name("table"), PROCEDURE
            ),
        ),
        "cat_columns": lookup(columns, types, ["database_id", "type_name"]),
        "cat_indexes": keyed_tables.withColumn("is_primary_key", lit(True)),
        "cat_index_columns": columns.filter(col("key_ordinal") > 0).withColumn(
            "index_id", lit(_PRIMARY_INDEX)
        ),
    }

    def load_table(name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        return catalog[name].select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )

    return CatalogSnapshot(load_table)


def _parse_table_metadata(metadata: DataFrame) -> DataFrame:
    """Parse each table's names, columns and rules. The two ids after its own are reserved for its primary key and loader."""
    numbered = with_row_number(metadata, ["database_id"], ["answer", "place"], "number")
    tables = _with_columns(numbered, metadata).withColumn(
        "definition", parse_full_table_definition(col("information"))
    )
    declared_name = col("definition.name")
    namespace_schema = regexp_extract("namespace", "__(.*)", 1)
    parsed_tables = tables.select(
        "database_id",
        (3 * col("number") - 2).alias("object_id"),
        coalesce(declared_name[0], namespace_schema).alias("schema"),
        coalesce(declared_name[1], "tableName").alias("table"),
        when(col("information").contains("\nType: VIEW\n"), VIEW)
        .otherwise(TABLE)
        .alias("type"),
        "columns",
        "definition.rules",
        "definition.table.*",
    ).withColumn("folded", fold("schema"))
    schemas = parsed_tables.groupBy("database_id", "folded").agg(
        F.min("object_id").alias("schema_id")
    )
    return lookup(parsed_tables, schemas, ["database_id", "folded"])


def _with_columns(tables: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add a ``columns`` array of names and types, parsed from the schema tree at the end of ``information``."""
    schema_tree = substring_index("information", "\nSchema: root", -1)
    subtrees = regexp_extract_all(
        schema_tree, lit(r"\n \|(-- [^\n]*+(?:\n \|    [^\n]*+)*+)"), 1
    )
    columns = transform(
        subtrees, lambda subtree: _parse_column(split(subtree, r"\n \|"))
    )

    # The tree prints a tab the same as a backslash followed by "t", so fetch the schema directly if a name has either.
    def fetch_schema(name_parts: Sequence[str]) -> list[dict]:
        schema = metadata.sparkSession.table(
            ".".join(map(backticked, name_parts))
        ).schema
        return [
            {"name": field.name, "type": field.dataType.simpleString()}
            for field in schema
        ]

    ambiguous_tables = (
        metadata.filter(schema_tree.rlike(r"\\[abfnrtv]"))
        .select(_SHOW_TABLE_NAME_COLUMNS)
        .distinct()
        .collect()
    )
    ddl = "namespace string, tableName string, columns array<struct<name: string, type: string>>"
    fetched_schemas = summary_table(
        metadata.sparkSession,
        [(*name, fetch_schema(name)) for name in ambiguous_tables],
        ddl,
    )
    return lookup(tables, fetched_schemas, _SHOW_TABLE_NAME_COLUMNS).withColumn(
        "columns", coalesce("columns", columns)
    )


def _parse_column(lines: Column) -> Column:
    """Parse a column's name and SQL type from its schema tree lines, including nested fields."""

    def extract_group(line: Column, group: int) -> Column:
        return regexp_extract(line, _SCHEMA_TREE_LINE_PATTERN, group)

    def get_depth(line: Column) -> Column:
        return coalesce(regexp_count(extract_group(line, 1), lit(r"\|")), lit(0))

    def line_to_sql(line: Column, index: Column) -> Column:
        depth = get_depth(line)
        next_depth = get_depth(get(lines, index + 1))
        return concat_ws(
            "",
            when(
                (depth > 0) & (extract_group(line, 4) == "nullable"),
                concat(extract_group(line, 2), lit(":")),
            ),
            _map_name(extract_group(line, 3), _SQL_TYPES),
            when(next_depth > depth, "<").otherwise(
                repeat(lit(">"), depth - next_depth)
            ),
            when(next_depth.between(1, depth), ","),
        )

    return struct(
        extract_group(lines[0], 2).alias("name"),
        array_join(transform(lines, line_to_sql), "").alias("type"),
    )


def _map_name(name: Column, mapping: Mapping[str, str]) -> Column:
    return coalesce(
        try_element_at(
            map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), name
        ),
        name,
    )


def _columns(tables: DataFrame) -> DataFrame:
    """Return one row per column. Use the declared order if the names still match, as the catalog puts partition columns last."""
    declared_names = map_keys("rules")
    current_names = col("columns")["name"]
    is_unchanged = sort_array(declared_names) == sort_array(current_names)
    ordered = tables.withColumn(
        "order", when(is_unchanged, declared_names).otherwise(current_names)
    )

    def build_column_metadata(column: Column) -> Column:
        return struct(
            column["name"].alias("name"),
            column["type"].alias("type"),
            array_position("order", column["name"]).alias("column_id"),
            array_position("key", column["name"]).alias("key_ordinal"),
            try_element_at("rules", column["name"]).alias("rule"),
        )

    columns = ordered.select(
        "database_id", "object_id", inline(transform("columns", build_column_metadata))
    )
    is_nullable = ~col("rule.required").eqNullSafe(True)
    return columns.withColumns(
        _infer_source_type(col("type"), col("rule"))
        | {"collation_name": lit(None), "is_nullable": is_nullable}
    )


def _infer_source_type(spark_type: Column, rule: Column) -> dict[str, Column]:
    """Return the name, length, precision and scale of a column's source type, falling back to a compatible type."""
    is_text = spark_type.rlike("^(string|char|varchar)")
    is_binary = spark_type == "binary"
    precision, scale = (
        regexp_extract(spark_type, r"^decimal\((\d+),(\d+)\)", group).try_cast("int")
        for group in (1, 2)
    )
    spark_to_source = {
        spec.stored_as.simpleString(): name
        for name, spec in SOURCE_TYPES.items()
        if spec.stored_as
    }
    type_name = coalesce(
        rule["source_type"],
        when(is_text, when(rule["padded"], "nchar").otherwise("nvarchar")),
        when(precision.isNotNull(), "decimal"),
        _map_name(spark_type, spark_to_source | {"binary": "varbinary"}),
    )
    text_bytes = rule["max_chars"] * when(
        type_name.isin(*DOUBLE_BYTE_TEXT_TYPES), 2
    ).otherwise(1)
    length = (
        when(is_text, text_bytes)
        .when(is_binary, nullifzero(rule["max_bytes"]))
        .otherwise(0)
    )
    time_scale = when(rule["time_scale"] < 0, 0).otherwise(rule["time_scale"])
    return {
        "type_name": type_name,
        "max_length": coalesce(length, lit(UNLIMITED_LENGTH)),
        "precision": coalesce(precision, lit(0)),
        "scale": coalesce(
            time_scale, scale, when(spark_type == "timestamp_ntz", 6).otherwise(0)
        ),
    }
