"""Process mirror requests in bulk, across all the databases they reference.

To avoid thousands of driver-side calls for thousands of requests, Spark derives every table definition, including
its key and loader, and commits them atomically as rows. Each table is lazily registered in the Spark catalog the
first time it is accessed by name.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from loadwarden.catalog.dictionary import get_columns_with_known_type
from loadwarden.catalog.snapshot import (
    OBJECT_KEY_COLUMNS,
    TABLE,
    VIEW,
    CatalogSnapshot,
    address,
)
from loadwarden.functions.audit import AUDIT_COLUMNS, names_audit_column
from loadwarden.functions.names import (
    STAGE_SCHEMA,
    fold,
    normalize_name_argument,
    qualified_name,
)
from loadwarden.operators.joins import anti_join, lookup
from loadwarden.plans.requests import (
    MIRROR,
    deduplicate_requests,
    declared_source_address,
    request_order,
    requested_stage_name,
)
from loadwarden.scratch import materialize
from loadwarden.warehouse import (
    Address,
    Loader,
    StoredTable,
    TableName,
    TableSpec,
    Warehouse,
)
from loadwarden.warehouse.declarations import column_spec_from_catalog

DEFINITIONS = TableName("catalog", "definitions")

_ADDRESS_COLUMNS = ["database_name", "schema_name", "object_name"]


class Estate:
    """A set of databases whose data files and table definitions are stored in one shared warehouse, ``home``."""

    def __init__(self, home: Warehouse):
        self.home = home

    def set_up_mirrors(
        self, requests: DataFrame, snapshot: CatalogSnapshot, execute: bool = False
    ) -> DataFrame:
        """Return the staging and target tables the mirror requests would create, and create them if ``execute`` is set.

        Requests apply in submission order, and those whose source is missing from the catalog are skipped.
        Existing tables are left unchanged. All tables in a run are committed atomically.
        """
        new_definitions = _build_definitions(requests, snapshot)
        if self.home.exists(DEFINITIONS):
            new_definitions = anti_join(
                new_definitions, self.home.read(DEFINITIONS), _ADDRESS_COLUMNS
            )
        if not execute:
            return _describe_definitions(new_definitions)
        spec = TableSpec.of(
            new_definitions.withColumn("run_no", lit(0)).schema,
            order_by=_ADDRESS_COLUMNS,
            partition_by=["run_no"],
        )
        self.home.ensure_table(DEFINITIONS, spec)
        run_no = self.home.next_partition(DEFINITIONS)
        self.home.replace_partitions(
            DEFINITIONS, materialize(new_definitions).withColumn("run_no", lit(run_no))
        )
        return _describe_definitions(
            self.home.read(DEFINITIONS).filter(col("run_no") == run_no)
        )

    def database(self, name: str) -> Warehouse:
        """Return a warehouse scoped to one database, for reading tables and running loaders by name."""
        return _Database(self.home, name)


class _Database(Warehouse):
    """A warehouse that lazily registers the tables defined for it in its ``Estate``."""

    def __init__(self, home: Warehouse, database: str):
        digest = hashlib.sha256(normalize_name_argument(database).encode()).hexdigest()[
            :16
        ]
        super().__init__(home.spark, home.root, f"{home.name}_{digest}")
        self._home, self._database_name = home, database

    def exists(self, table: TableName) -> bool:
        return super().exists(table) or self._register(
            schema_name=table.schema, object_name=table.table
        )

    def read(self, table: TableName) -> DataFrame:
        self.exists(table)
        return super().read(table)

    def describe(self, table: TableName) -> StoredTable:
        self.exists(table)
        return super().describe(table)

    def databases(self) -> list[str]:
        self._register()
        return super().databases()

    def _register(self, **filters: str) -> bool:
        """Register the defined tables matching ``filters`` in the Spark catalog, and return whether any matched."""
        if not self._home.exists(DEFINITIONS):
            return False
        definitions = self._home.read(DEFINITIONS)
        catalog = Warehouse(self.spark, self.root, self.name)
        found = False
        for col_name, value in {
            "database_name": self._database_name,
            **filters,
        }.items():
            definitions = definitions.filter(col(col_name) == fold(lit(value)))
        for row in definitions.toLocalIterator():
            catalog.ensure_table(TableName(*row.spelling), _build_table_spec(row))
            found = True
        return found


def _build_table_spec(definition: Row) -> TableSpec:
    columns = [
        column_spec_from_catalog(column_def.name, column_def, column_def.required)
        for column_def in definition.columns
    ]
    source = (
        Address(*definition.loads_from)
        if definition.is_stage
        else TableName(*definition.loads_from[2:])
    )
    loader = Loader(source, stamps=definition.is_stage)
    return TableSpec(
        columns, key=definition.key, source=definition.owner, loader=loader
    ).with_audit_columns()


def _build_definitions(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Build a definition for each table the mirror requests need, using the earliest request for that table."""
    source_schema = col("source_schema")
    source_object = col("source_object")
    null_string = lit(None).cast("string")
    stage_table = lit(STAGE_SCHEMA), requested_stage_name()

    def build_table_struct(
        is_stage: bool, table_name: tuple[Column, Column], source: tuple[Column, ...]
    ) -> Column:
        return struct(
            address("target_database", *table_name).alias("table"),
            lit(is_stage).alias("is_stage"),
            struct(
                *(
                    part.alias(field)
                    for part, field in zip(table_name, TableName._fields)
                )
            ).alias("spelling"),
            struct(
                *(part.alias(field) for part, field in zip(source, Address._fields))
            ).alias("loads_from"),
        )

    tables = array(
        build_table_struct(
            False,
            (source_schema, source_object),
            (null_string, null_string, *stage_table),
        ),
        build_table_struct(
            True,
            stage_table,
            (
                col("source_server"),
                col("source_database"),
                source_schema,
                source_object,
            ),
        ),
    )
    definition = struct(
        request_order(),
        "is_stage",
        "spelling",
        "loads_from",
        qualified_name(*(f"address.{part}" for part in _ADDRESS_COLUMNS)).alias(
            "owner"
        ),
        coalesce("force_nullability", lit(True)).alias("force_nullability"),
        *OBJECT_KEY_COLUMNS,
    )
    mirror_requests = deduplicate_requests(requests, MIRROR).withColumn(
        "address", declared_source_address()
    )
    earliest_definitions = materialize(
        lookup(mirror_requests, snapshot.resolve(TABLE, VIEW), "address", "inner")
        .select("*", inline(tables))
        .groupBy("table")
        .agg(F.min(definition).alias("first"))
        .select("table.*", "first.*")
    )

    def with_required_flag(column_def: Column) -> Column:
        is_nullable = col("force_nullability") | column_def["is_nullable"]
        return column_def.withField(
            "required", column_def["key_ordinal"].isNotNull() | ~is_nullable
        )

    source_columns = _get_source_columns(
        snapshot, earliest_definitions.select(OBJECT_KEY_COLUMNS).distinct()
    )
    return lookup(earliest_definitions, source_columns, OBJECT_KEY_COLUMNS).select(
        *_ADDRESS_COLUMNS,
        "order.request_id",
        "spelling",
        "is_stage",
        "loads_from",
        "owner",
        coalesce(transform("columns", with_required_flag), array()).alias("columns"),
        coalesce("key", array()).alias("key"),
    )


def _get_source_columns(snapshot: CatalogSnapshot, sources: DataFrame) -> DataFrame:
    """Return each source's non-audit ``columns`` (keeping the first of any duplicate name) and ``key`` column names."""
    metadata_cols = (
        "type_name",
        "max_length",
        "precision",
        "scale",
        "is_nullable",
        "key_ordinal",
    )
    column_def = struct("column_id", col("ColumnName").alias("name"), *metadata_cols)
    first_def = col("first")
    key_column = when(
        first_def["key_ordinal"].isNotNull(),
        struct("first.key_ordinal", "first.column_id", "first.name"),
    )
    return (
        get_columns_with_known_type(snapshot, sources)
        .filter(~names_audit_column("ColumnName"))
        .repartition(*OBJECT_KEY_COLUMNS)
        .groupBy(*OBJECT_KEY_COLUMNS, fold("ColumnName"))
        .agg(F.min(column_def).alias("first"))
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(first_def)).alias("columns"),
            sort_array(collect_list(key_column))["name"].alias("key"),
        )
    )


def _describe_definitions(definitions: DataFrame) -> DataFrame:
    def format_name_list(names: Column) -> Column:
        return array_join(transform(names, fold), ",")

    field_suffixes = dict(
        zip(Address._fields, ("server", "database", "schema", "object"))
    )
    return definitions.select(
        "database_name",
        "schema_name",
        col("object_name").alias("table_name"),
        "request_id",
        format_name_list(concat("columns.name", lit(list(AUDIT_COLUMNS)))).alias(
            "column_names"
        ),
        format_name_list(col("key")).alias("key_columns"),
        *(
            fold(col("loads_from")[field]).alias(f"from_{suffix}")
            for field, suffix in field_suffixes.items()
        ),
    )
