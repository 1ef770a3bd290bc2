"""Maintenance checks that compare existing mirrors with their requests and sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from loadwarden.catalog.audits import get_business_columns
from loadwarden.catalog.snapshot import (
    OBJECT_KEY_COLUMNS,
    PROCEDURE,
    TABLE,
    VIEW,
    CatalogSnapshot,
    address,
    is_online,
)
from loadwarden.functions.names import STAGE_SCHEMA, fold, matches_name, loader_name
from loadwarden.operators.joins import flag_matches, anti_join, lookup, semi_join
from loadwarden.plans.requests import (
    LOAD,
    MIRROR,
    deduplicate_requests,
    has_server_without_database,
    resolved_source_address,
    declared_source_address,
    target_address,
    request_order,
    requested_stage_name,
)
from loadwarden.scratch import materialize


def find_stage_collisions(requests: DataFrame) -> DataFrame:
    """Find stage table names that collide across different sources, such as ``a_b.c`` and ``a.b_c``."""
    return (
        deduplicate_requests(requests, MIRROR)
        .groupBy(
            fold("target_database").alias("database_name"),
            fold(requested_stage_name()).alias("stage_name"),
        )
        .agg(
            count_distinct(declared_source_address()).alias("sources"),
            count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .filter(col("sources") > 1)
    )


def find_shadowed_requests(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Find requests whose source differs from that of the first request to create their target's loader.

    Each target has one loader and setup never replaces it, so these requests are silently skipped. Both sides of the
    comparison include only requests that would create a loader: loads that are not refused, and mirrors whose source
    is in the catalog.
    """
    mirrors = deduplicate_requests(requests, MIRROR).withColumn(
        "address", declared_source_address()
    )
    valid_mirrors = semi_join(
        mirrors, snapshot.located_objects(TABLE, VIEW), "address"
    ).drop("address")
    loader_requests = materialize(
        valid_mirrors.union(
            deduplicate_requests(requests, LOAD).filter(~has_server_without_database())
        ).select(
            request_order(),
            target_address().alias("target"),
            resolved_source_address().alias("source"),
        )
    )
    first_requests = loader_requests.groupBy("target").agg(
        F.min(struct("order", "source")).alias("first")
    )
    return (
        lookup(loader_requests, first_requests, "target")
        .filter(col("source") != col("first.source"))
        .select(
            "order.request_id",
            "target.*",
            col("first.order.request_id").alias("first_request_id"),
        )
    )


def find_orphan_stages(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Find stage tables that no mirror request uses, and flag whether their loader still exists."""
    stages = snapshot.located_objects(TABLE).filter(
        matches_name("SchemaName", STAGE_SCHEMA)
    )
    requested_stages = requests.filter(col("kind") == MIRROR).select(
        address("target_database", lit(STAGE_SCHEMA), requested_stage_name()).alias(
            "address"
        )
    )
    orphans = anti_join(stages, requested_stages, "address").withColumn(
        "loader", fold(loader_name("ObjectName"))
    )
    loaders = snapshot.objects(PROCEDURE).withColumn("loader", fold("ObjectName"))
    return flag_matches(
        orphans, loaders, ["database_id", "schema_id", "loader"], "has_loader"
    ).select(
        *OBJECT_KEY_COLUMNS,
        "DbName",
        col("ObjectName").alias("TableName"),
        "has_loader",
    )


def compute_mirror_coverage(
    requests: DataFrame, snapshot: CatalogSnapshot
) -> DataFrame:
    """Count tables per online user database with no primary key, with a requested mirror and with an existing mirror."""
    tables = snapshot.located_objects(TABLE)
    mirrors = requests.filter(col("kind") == MIRROR).withColumn(
        "address", target_address()
    )
    requested_sources = (
        flag_matches(mirrors, tables, "address", "has_target")
        .groupBy(declared_source_address().alias("address"))
        .agg(bool_or("has_target").alias("is_mirrored"))
    )
    counts = (
        lookup(
            snapshot.with_key_flag(tables.filter(is_online())),
            requested_sources,
            "address",
        )
        .groupBy("database_id")
        .agg(
            count("*").alias("table_count"),
            count_if(~col("has_key")).alias("keyless_count"),
            count("is_mirrored").alias("requested_count"),
            count_if("is_mirrored").alias("mirrored_count"),
        )
    )
    databases = snapshot.databases().filter(is_online()).select("database_id", "DbName")
    return databases.join(counts, "database_id", "left").fillna(0)


def detect_schema_drift(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Find columns that differ between a mirror's source and target. Drift occurs because setup never alters a table.

    Each source-target pair is compared once, regardless of how many requests reference it.
    """
    mirrors = deduplicate_requests(requests, MIRROR).select(
        "request_id",
        declared_source_address().alias("source"),
        target_address().alias("target"),
    )
    for side, object_types in {"source": (TABLE, VIEW), "target": (TABLE,)}.items():
        objects = (
            snapshot.resolve(*object_types)
            .select("address", struct(*OBJECT_KEY_COLUMNS))
            .toDF(side, f"{side}_id")
        )
        mirrors = lookup(mirrors, objects, side, "inner")
    pair_keys = ["source_id", "target_id"]
    mirrors = materialize(mirrors.select("request_id", *pair_keys))

    pair_objects = (
        mirrors.select(*pair_keys)
        .distinct()
        .select(*pair_keys, posexplode(array(*pair_keys)).alias("side", "object"))
        .select(*pair_keys, "side", "object.*")
    )
    mismatches = (
        lookup(
            pair_objects, get_business_columns(snapshot), OBJECT_KEY_COLUMNS, "inner"
        )
        .groupBy(*pair_keys, "column_name")
        .agg(
            min_by("declared", when(col("side") == 0, col("column_id"))).alias(
                "source"
            ),
            min_by("declared", when(col("side") == 1, col("column_id"))).alias(
                "target"
            ),
        )
        .filter(~col("source").eqNullSafe(col("target")))
    )
    drift_type = (
        when(col("target").isNull(), "missing_in_target")
        .when(col("source").isNull(), "missing_in_source")
        .otherwise("type_changed")
    )
    return lookup(mirrors, mismatches, pair_keys, "inner").select(
        "request_id",
        "column_name",
        drift_type.alias("drift"),
        col("source.type_name").alias("source_type"),
        col("target.type_name").alias("target_type"),
    )
