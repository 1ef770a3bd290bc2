"""Determine which tables, keys and loaders requests need, and which still have to be created."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from loadwarden.catalog.dictionary import get_columns_with_known_type, is_required
from loadwarden.catalog.snapshot import (
    OBJECT_KEY_COLUMNS,
    PRIMARY_KEY,
    PROCEDURE,
    TABLE,
    VIEW,
    CatalogSnapshot,
    address,
)
from loadwarden.functions.audit import LOAD_KEY, LOAD_TIME, names_audit_column
from loadwarden.functions.names import STAGE_SCHEMA, key_name, loader_name
from loadwarden.operators.joins import flag_matches, anti_join, lookup, semi_join
from loadwarden.operators.ordered import with_row_number
from loadwarden.plans.requests import (
    LOAD,
    MIRROR,
    deduplicate_requests,
    declared_source_address,
    requested_key_name,
    requested_stage_name,
)
from loadwarden.scratch import materialize
from loadwarden.warehouse import TableName, TableSpec, Warehouse

REGISTRY = TableName("catalog", "registry")
_ENTRY_COLUMNS = ["database_name", "schema_name", "object_name", "object_type"]
_REQUEST_COLUMNS = ["request_id", "force_nullability"]

# Audit column types, using the source system's type names.
_AUDIT_TYPES = {LOAD_TIME: "datetime2", LOAD_KEY: "bigint"}


def _get_required_objects(
    requests: DataFrame, *objects: tuple[Column, Column, str]
) -> DataFrame:
    """Return one row per request and object, where each object is a (schema, name, type) in the target database."""
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            col("target_database").alias("database_name"),
            schema.alias("schema_name"),
            name.alias("object_name"),
            lit(object_type).alias("object_type"),
        )
        for step_no, (schema, name, object_type) in enumerate(objects, 1)
    ]
    return _with_identity(requests.select("*", inline(array(*steps))))


def _with_identity(entries: DataFrame) -> DataFrame:
    """Add ``identity``, a normalized join key shared by all entries for the same object."""
    object_address = address("database_name", "schema_name", "object_name").alias(
        "address"
    )
    return entries.withColumn("identity", struct(object_address, "object_type"))


def _get_catalog_entries(snapshot: CatalogSnapshot, *object_types: str) -> DataFrame:
    return (
        snapshot.located_objects(*object_types)
        .select("DbName", "SchemaName", "ObjectName", "type")
        .toDF(*_ENTRY_COLUMNS)
    )


def _get_existing_objects(snapshot: CatalogSnapshot) -> DataFrame:
    return _with_identity(_get_catalog_entries(snapshot, TABLE, PRIMARY_KEY, PROCEDURE))


def find_missing_load_objects(
    requests: DataFrame, snapshot: CatalogSnapshot
) -> DataFrame:
    """Find target tables, loaders and keys that are required by loads but missing from the catalog."""
    schema = col("target_schema")
    table = col("target_object")
    required_objects = _get_required_objects(
        deduplicate_requests(requests, LOAD),
        (schema, table, TABLE),
        (schema, loader_name(table), PROCEDURE),
        (schema, requested_key_name(), PRIMARY_KEY),
    )
    return anti_join(
        required_objects, _get_existing_objects(snapshot), "identity"
    ).select("request_id", "object_type", "object_name")


def _get_mirror_objects(mirrors: DataFrame) -> DataFrame:
    """Return the six objects each mirror requires, in creation order."""
    schema = col("source_schema")
    table = col("source_object")
    stage_schema = lit(STAGE_SCHEMA)
    stage_table = requested_stage_name()
    return _get_required_objects(
        mirrors,
        (schema, table, TABLE),
        (schema, key_name(schema, table), PRIMARY_KEY),
        (stage_schema, stage_table, TABLE),
        (stage_schema, key_name(stage_schema, stage_table), PRIMARY_KEY),
        (schema, loader_name(table), PROCEDURE),
        (stage_schema, loader_name(stage_table), PROCEDURE),
    )


def _get_mirror_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(requests, MIRROR).withColumn(
        "address", declared_source_address()
    )


def plan_mirrors(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Build the ``mirror`` dry-run plan for all mirror requests at once, checking each step against the catalog."""
    sources = (
        snapshot.with_key_flag(snapshot.located_objects(TABLE, VIEW))
        .groupBy("address")
        .agg(bool_or("has_key").alias("has_key"))
    )
    required_objects = _get_mirror_objects(
        lookup(_get_mirror_requests(requests), sources, "address")
    )
    action = (
        when(col("has_key").isNull(), "no_source")
        .when(col("is_present"), "exists")
        .when((col("object_type") == PRIMARY_KEY) & ~col("has_key"), "no_key")
        .otherwise("create")
    )
    return flag_matches(
        required_objects, _get_existing_objects(snapshot), "identity", "is_present"
    ).select(
        "request_id",
        "step_no",
        "schema_name",
        "object_name",
        "object_type",
        action.alias("planned_action"),
    )


def register_mirrors(
    warehouse: Warehouse,
    requests: DataFrame,
    snapshot: CatalogSnapshot,
    registry: TableName = REGISTRY,
) -> DataFrame:
    """Register the tables and loaders that mirrors need, without duplicates, and return the new entries.

    A new registry is seeded with the catalog's objects. Each run writes its entries to a single new partition, so
    they become visible together and existing entries are never rewritten.
    """
    seed = _get_catalog_entries(snapshot).withColumns(
        {"request_id": lit(None).cast("long"), "run_no": lit(0)}
    )
    warehouse.ensure_table(registry, TableSpec.of(seed.schema, partition_by=["run_no"]))
    if not warehouse.partitions(registry):
        warehouse.replace_partitions(registry, seed)
    run_no = warehouse.next_partition(registry)

    mirrors = semi_join(
        _get_mirror_requests(requests), snapshot.located_objects(TABLE, VIEW), "address"
    )
    required_objects = _get_mirror_objects(mirrors).filter(
        col("object_type") != PRIMARY_KEY
    )
    new_entries = (
        anti_join(
            required_objects, _with_identity(warehouse.read(registry)), "identity"
        )
        .groupBy("identity")
        .agg(F.min(struct("request_id", "step_no", *_ENTRY_COLUMNS)).alias("first"))
        .select("first.*", lit(run_no).alias("run_no"))
    )
    warehouse.replace_partitions(registry, new_entries)
    return (
        warehouse.read(registry)
        .filter(col("run_no") == run_no)
        .select(*_ENTRY_COLUMNS, "request_id")
    )


def process_mirror_requests(
    requests: DataFrame,
    snapshot: CatalogSnapshot,
    warehouse: Warehouse | None = None,
    execute: bool = False,
) -> DataFrame:
    """Return the plan for all mirror requests or, with ``execute``, register their objects in ``warehouse``."""
    if not execute:
        return plan_mirrors(requests, snapshot)
    if warehouse is None:
        raise ValueError("executing needs the warehouse that holds the registry")
    return register_mirrors(warehouse, requests, snapshot)


def build_mirror_columns(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Build each requested mirror's stage and target column definitions: source columns, then audit columns.

    For a source with a single request, the request fields are carried on its column rows. Only the columns of
    sources shared by multiple requests need an extra shuffle to join back to those requests.
    """
    resolved_mirrors = lookup(
        _get_mirror_requests(requests),
        snapshot.resolve(TABLE, VIEW),
        "address",
        "inner",
    )
    mirrors = materialize(
        resolved_mirrors.select(*_REQUEST_COLUMNS, *OBJECT_KEY_COLUMNS)
    )
    sources = mirrors.groupBy(OBJECT_KEY_COLUMNS).agg(
        (count("*") > 1).alias("is_shared"),
        *(F.min(name).alias(name) for name in _REQUEST_COLUMNS)
    )
    columns = _number_columns(snapshot, sources)
    is_shared = col("is_shared")
    shared_columns = lookup(
        mirrors,
        columns.filter(is_shared).drop(*_REQUEST_COLUMNS),
        OBJECT_KEY_COLUMNS,
        "inner",
    )
    required = is_required(coalesce("force_nullability", lit(True))).alias("required")
    return shared_columns.unionByName(columns.filter(~is_shared)).select(
        "request_id",
        col("column_no").cast("int"),
        "column_name",
        "type_name",
        "key_ordinal",
        required,
    )


def _number_columns(snapshot: CatalogSnapshot, sources: DataFrame) -> DataFrame:
    """Assign ordinal positions to business and audit columns, once per source rather than per request."""
    business_columns = (
        get_columns_with_known_type(snapshot, sources)
        .withColumns({"column_name": col("ColumnName"), "is_audit": lit(False)})
        .filter(~names_audit_column("column_name"))
    )
    audit_types = map_from_arrays(
        lit(list(_AUDIT_TYPES)), lit(list(_AUDIT_TYPES.values()))
    )
    audit_columns = sources.select(
        "*",
        lit(True).alias("is_audit"),
        posexplode(audit_types).alias("column_id", "column_name", "type_name"),
        lit(None).alias("key_ordinal"),
        lit(True).alias("is_nullable"),
    )
    columns = materialize(
        business_columns.select(audit_columns.columns).union(audit_columns)
    )
    # Including ``is_shared`` in the partition key lets filters on it be pushed down before the shuffle.
    return with_row_number(
        columns,
        [*OBJECT_KEY_COLUMNS, "is_shared"],
        ["is_audit", "column_id"],
        "column_no",
    )
