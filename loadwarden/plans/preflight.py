"""Preflight checks that validate load requests against the catalog before any data is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from loadwarden.catalog.snapshot import OBJECT_KEY_COLUMNS, CatalogSnapshot
from loadwarden.functions.datatypes import (
    UNLIMITED_LENGTH,
    type_capacity,
    declared_type,
)
from loadwarden.functions.names import fold
from loadwarden.functions.text import matching_labels, split_list
from loadwarden.operators.joins import lookup
from loadwarden.plans.column_lists import pair_columns_by_position
from loadwarden.plans.requests import (
    LOAD,
    deduplicate_requests,
    resolved_source_address,
    target_address,
)
from loadwarden.scratch import materialize

_COLUMN_KEY = ["address", "column_name"]


def _normalize_list_items(text: str) -> Column:
    return transform(split_list(text), fold)


def _get_requested_columns(
    requests: DataFrame, snapshot: CatalogSnapshot, *addresses: Column
) -> DataFrame:
    """Return catalog columns for only the tables that loads reference through the given address expressions."""
    return snapshot.columns_at(
        requests.filter(col("kind") == LOAD).select(explode(array(*addresses)))
    )


def check_lists(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Validate each load's column lists: compare lengths and count unknown, duplicate and missing required columns."""
    catalog = materialize(
        _get_requested_columns(
            requests, snapshot, resolved_source_address(), target_address()
        )
        .groupBy(*_COLUMN_KEY)
        .agg(count_if(~col("is_nullable")).alias("required"))
    )

    def build_side_struct(
        table_address: Column, list_column: str, is_target: bool
    ) -> Column:
        names = _normalize_list_items(list_column)
        return struct(
            table_address.alias("address"),
            names.alias("items"),
            lit(is_target).alias("is_target"),
        )

    # An empty list still produces one row with a null name, so no request is dropped.
    sides = array(
        build_side_struct(resolved_source_address(), "source_columns", False),
        build_side_struct(target_address(), "target_columns", True),
    )
    listed_columns = (
        deduplicate_requests(requests, LOAD)
        .select("request_id", target_address().alias("target"), inline(sides))
        .withColumn("column_name", explode_outer("items"))
        .groupBy("request_id", "target", "is_target", *_COLUMN_KEY)
        .agg(count("column_name").alias("uses"))
    )

    def sum_if(value: Column | str, condition: Column) -> Column:
        return F.sum(when(condition, zeroifnull(value)).otherwise(0))

    is_target = col("is_target")
    is_unknown = col("required").isNull()
    counts = (
        lookup(listed_columns, catalog, _COLUMN_KEY)
        .groupBy("request_id", "target")
        .agg(
            sum_if("uses", ~is_target).alias("source_items"),
            sum_if("uses", is_target).alias("target_items"),
            sum_if("uses", ~is_target & is_unknown).alias("unknown_source"),
            sum_if("uses", is_target & is_unknown).alias("unknown_target"),
            sum_if(col("uses") - 1, is_target & (col("uses") > 1)).alias(
                "repeated_target"
            ),
            sum_if("required", is_target).alias("listed_required"),
        )
    )
    required_counts = catalog.groupBy(col("address").alias("target")).agg(
        F.sum("required").alias("all_required")
    )
    max_violations = greatest(
        "unknown_source", "unknown_target", "repeated_target", "unlisted_required"
    )
    has_valid_lengths = (col("source_items") == col("target_items")) & (
        col("source_items") > 0
    )
    return (
        lookup(counts, required_counts, "target")
        .withColumn(
            "unlisted_required", zeroifnull("all_required") - col("listed_required")
        )
        .withColumn("loadable", has_valid_lengths & (max_violations == 0))
        .drop("target", "all_required", "listed_required")
    )


def check_keys(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Validate primary key columns, returning one row per load, key column and ``problem``.

    A key column may be ``unknown`` to the target, ``repeated`` in the list, ``nullable``, of ``unlimited``
    length, or ``not_loaded`` (omitted from the target column list and therefore left null).
    """
    catalog = (
        _get_requested_columns(requests, snapshot, target_address())
        .groupBy(*_COLUMN_KEY)
        .agg(
            bool_or("is_nullable").alias("nullable"),
            bool_or(col("max_length") == UNLIMITED_LENGTH).alias("unlimited"),
        )
    )
    key_columns = (
        deduplicate_requests(requests, LOAD)
        .withColumns(
            {
                "address": target_address(),
                "loaded": _normalize_list_items("target_columns"),
            }
        )
        .withColumn("column_name", explode(_normalize_list_items("key_columns")))
        .groupBy(
            "request_id",
            *_COLUMN_KEY,
            array_contains("loaded", col("column_name")).alias("is_loaded"),
        )
        .count()
    )
    problems = {
        "unknown": col("nullable").isNull(),
        "repeated": col("count") > 1,
        "nullable": col("nullable"),
        "unlimited": col("unlimited"),
        "not_loaded": ~col("is_loaded"),
    }
    return lookup(key_columns, catalog, _COLUMN_KEY).select(
        "request_id", "column_name", explode(matching_labels(problems)).alias("problem")
    )


def check_types(requests: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Check declared types for compatibility, returning one row per load, pair of known columns and ``risk``.

    Values may be ``too_long`` for a text or binary target, ``overflow`` the target's range, be ``rounded``, or be
    ``null`` for a non-nullable target. ``conversion`` marks a cast across type families or from Unicode to a code page.
    """
    type_profile = (
        type_capacity()
        .withField("declared", declared_type(~col("is_nullable")))
        .withField("is_nullable", col("is_nullable"))
    )
    catalog = materialize(
        _get_requested_columns(
            requests, snapshot, resolved_source_address(), target_address()
        )
        .filter(col("type_name").isNotNull())
        .groupBy(*_COLUMN_KEY)
        .agg(
            min_by(type_profile, struct(*OBJECT_KEY_COLUMNS, "column_id")).alias(
                "profile"
            )
        )
    )
    pairs = pair_columns_by_position(requests)
    for side, table_address in {
        "source": resolved_source_address(),
        "target": target_address(),
    }.items():
        keyed_pairs = pairs.withColumns(
            {"address": table_address, "column_name": fold(f"{side}_column")}
        )
        pairs = lookup(
            keyed_pairs,
            catalog.withColumnRenamed("profile", side),
            _COLUMN_KEY,
            "inner",
        )

    source, target = col("source"), col("target")

    def exceeds_target(field: str) -> Column:
        return source[field] > target[field]

    same_family = source["family"] == target["family"]
    below_target_min = (source["low"] < target["low"]) | (
        source["earliest"] < target["earliest"]
    )
    risks = {
        "too_long": (
            (target["family"] == "text")
            | (same_family & (target["family"] == "binary"))
        )
        & exceeds_target("width"),
        "overflow": same_family & (exceeds_target("high") | below_target_min),
        "rounded": same_family & exceeds_target("scale"),
        "conversion": ~same_family | exceeds_target("is_unicode"),
        "null": exceeds_target("is_nullable"),
    }
    return pairs.select(
        "request_id",
        "item_no",
        col("source.declared").alias("source_type"),
        col("target.declared").alias("target_type"),
        explode(matching_labels(risks)).alias("risk"),
    )
