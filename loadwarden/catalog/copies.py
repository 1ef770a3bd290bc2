"""Detect tables with identical or similar columns, such as forgotten copies and unregistered mirrors.

A table's *layout* is the set of its normalized business column names. Layouts are deduplicated before
comparison, so a table that exists in every tenant database is compared only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    first,
    greatest,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from loadwarden.catalog.snapshot import OBJECT_KEY_COLUMNS, TABLE, CatalogSnapshot
from loadwarden.functions.audit import names_audit_column
from loadwarden.functions.names import fold
from loadwarden.operators.joins import lookup, tiled_join
from loadwarden.operators.similarity import find_similar_sets
from loadwarden.scratch import condensed, materialize


def group_tables_by_layout(snapshot: CatalogSnapshot) -> DataFrame:
    """Return each table that shares a layout, with the first table in its group and the group size in ``copies``.

    All tables with at least one business column are considered. Unlike ``find_similar_table_pairs``, this returns
    at most one row per table regardless of group size.
    """
    tables = _get_table_layouts(snapshot, min_columns=1)
    groups = tables.groupBy("layout").agg(
        F.min("table").alias("first"), count("*").alias("copies")
    )
    return lookup(tables, groups.filter(col("copies") > 1), "layout", "inner").select(
        "table.*",
        *(col("first")[key].alias(f"first_{key}") for key in OBJECT_KEY_COLUMNS),
        "copies",
    )


def find_similar_table_pairs(
    snapshot: CatalogSnapshot, threshold: float = 0.8, min_columns: int = 5
) -> DataFrame:
    """Find all table pairs whose layouts have a Jaccard ``similarity`` of at least ``threshold``.

    Layout pairs are expanded to table pairs in the final step, using tiled joins.
    """
    tables = _get_table_layouts(snapshot, min_columns)
    members = tables.select("layout", "table")
    layout_pairs = _find_similar_layout_pairs(tables, threshold)
    left_expanded = materialize(
        tiled_join(layout_pairs, members.toDF("set_a", "a"), "set_a")
    )
    table_pairs = tiled_join(left_expanded, members.toDF("set_b", "b"), "set_b").filter(
        (col("set_a") != col("set_b")) | (col("a") < col("b"))
    )
    sides = {"a": least("a", "b"), "b": greatest("a", "b")}
    id_columns = [
        table[key].alias(f"{key}_{side}")
        for side, table in sides.items()
        for key in OBJECT_KEY_COLUMNS
    ]
    return table_pairs.select(*id_columns, "similarity")


def _get_table_layouts(snapshot: CatalogSnapshot, min_columns: int) -> DataFrame:
    """Return each ``table`` with its sorted column names in ``items`` and their hash in ``layout``."""
    return materialize(
        snapshot.columns()
        .filter(~names_audit_column("ColumnName"))
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(sort_array(collect_set(fold("ColumnName"))).alias("items"))
        .filter(size("items") >= min_columns)
        .join(snapshot.objects(TABLE).select(OBJECT_KEY_COLUMNS), OBJECT_KEY_COLUMNS)
        .select(
            struct(*OBJECT_KEY_COLUMNS).alias("table"),
            "items",
            unhex(sha2(to_json("items"), 256)).alias("layout"),
        )
    )


@condensed
def _find_similar_layout_pairs(tables: DataFrame, threshold: float) -> DataFrame:
    """Find similar layout pairs, including a self-pair for each layout shared by multiple tables."""
    layouts = materialize(
        tables.groupBy(col("layout").alias("set_id")).agg(
            first("items").alias("items"), count("*").alias("uses")
        )
    )
    return find_similar_sets(layouts, threshold).union(
        layouts.filter("uses > 1").select("set_id", "set_id", lit(1.0))
    )
