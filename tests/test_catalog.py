"""Tests for the arguments and persisted output of the catalog and planning jobs."""

import pytest
from pyspark.errors import AnalysisException

from loadwarden.catalog import jobs
from loadwarden.catalog.copies import group_tables_by_layout, find_similar_table_pairs
from loadwarden.catalog.inventory import (
    OBJECT_INVENTORY_TABLE,
    get_export_path,
    load_exported_objects,
)
from loadwarden.plans.jobs import register_mirror_objects
from loadwarden.plans.provisioning import REGISTRY
from loadwarden.session import temporary_settings
from tests.builders import catalog
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("databases", "expected"),
    [
        ("", set()),
        (" ZÁSOBY ,Billing,sys_core", {"Zásoby", "sys_core"}),
        ("Zasoby,\tOdd]Name", set()),
    ],
)
def test_inventory_filters_by_database_list(spark, odd_dir, databases, expected):
    assert {
        row.DbName
        for row in jobs.table_inventory_listed(spark, odd_dir, databases).collect()
    } == expected


def test_filtered_column_dictionary_matches_subset_of_full_dictionary(spark, odd_dir):
    filtered_df = jobs.column_dictionary(
        spark, odd_dir, "FINANCE", "gl", "ledger_lines "
    )
    assert filtered_df.count() == 11
    assert_same_rows(
        filtered_df,
        jobs.column_dictionary(spark, odd_dir).filter("ObjectName = 'Ledger_Lines'"),
    )


def test_loading_exports_overwrites_snapshot_unless_an_export_is_missing(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "exports")
    export_df = spark.createDataFrame(
        [(1, 2, "t", "U")], "object_id long, schema_id long, name string, type string"
    )
    for database_id, df in {
        1: export_df,
        2: export_df,
        3: export_df.limit(0),
        4: export_df,
    }.items():
        df.write.parquet(get_export_path(root, database_id))

    def load_inventory(*states):
        databases = [
            (db_id, f"db.[{db_id}]", state) for db_id, state in enumerate(states, 1)
        ]
        load_exported_objects(
            warehouse,
            spark.createDataFrame(
                databases, "database_id long, DbName string, state int"
            ),
            root,
        )
        return warehouse.read(OBJECT_INVENTORY_TABLE)

    expected = [(1, "db.[1]", 1, 2, "t", "U"), (2, "db.[2]", 1, 2, "t", "U")]
    assert_same_rows(load_inventory(0, 0, 0, None, 6), expected)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_inventory(0, 0, 0, 0, 0)
    assert_same_rows(warehouse.read(OBJECT_INVENTORY_TABLE), expected)
    assert load_inventory(6).count() == 0


def test_register_mirror_objects_is_idempotent(spark, warehouse, odd_dir):
    assert register_mirror_objects(spark, odd_dir, warehouse).count() > 0
    entries = warehouse.read(REGISTRY).collect()
    assert register_mirror_objects(spark, odd_dir, warehouse).count() == 0
    assert_same_rows(warehouse.read(REGISTRY), entries)


def test_single_table_filter_pushes_id_predicates_down_to_columns_scan(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            jobs.column_dictionary(spark, odd_dir, "Finance", "gl", "ledger_lines")
        )
    [scan] = [line for line in plan.splitlines() if "cat_columns" in line]
    assert "EqualTo(database_id,5)" in scan and "EqualTo(object_id,500)" in scan


def test_narrow_tables_are_grouped_by_layout_but_excluded_from_similar_pairs(spark):
    def make_int_columns(names: str) -> str:
        return ";".join(f"{name} int" for name in names.split())

    layouts = [
        "a b c",
        "C b a CreateETLKey",
        "a b",
        "a b c d e",
        "a b c d e f",
        "a b c d x",
        "e d c b a",
    ]
    snapshot = catalog(
        spark, {f"d.s.t{i}": make_int_columns(names) for i, names in enumerate(layouts)}
    )
    assert_same_rows(
        group_tables_by_layout(snapshot),
        [(5, 1, 5, 1, 2), (5, 2, 5, 1, 2), (5, 4, 5, 4, 2), (5, 7, 5, 4, 2)],
    )
    assert_same_rows(
        find_similar_table_pairs(snapshot),
        [(5, 4, 5, 5, 5 / 6), (5, 5, 5, 7, 5 / 6), (5, 4, 5, 7, 1)],
    )


def test_columns_to_objects_join_uses_shuffled_hash_join(spark):
    snapshot = catalog(
        spark,
        {"d.s.keyed": "*id int; note text", "d.s.keyless": "a bit", "d.s.bare": ""},
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        columns_df = snapshot.columns_of(snapshot.objects()).select(
            "ObjectName", "ColumnName", "type_name", "key_ordinal"
        )
        [join] = [
            line
            for line in get_physical_plan(columns_df).splitlines()
            if "Join [xxhash64(" in line
        ]
    assert "ShuffledHashJoin" in join and "BuildRight" in join
    expected = [
        ("keyed", "id", "int", 1),
        ("keyed", "note", "text", None),
        ("keyless", "a", "bit", None),
    ]
    assert_same_rows(columns_df, expected)
