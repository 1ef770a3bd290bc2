"""Tests for creating and replacing warehouse tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import DataType, LongType, StringType

from loadwarden.catalog.dictionary import list_warehouse_columns
from loadwarden.errors import DefinitionError
from loadwarden.warehouse import ColumnSpec, TableName, TableSpec, Warehouse
from tests.support import assert_same_rows

TABLE = TableName("dbo", "numbers")
NUMBERS_SPEC = TableSpec([ColumnSpec("id", LongType())], key=["id"])


def test_table_spec_with_unusual_names_round_trips_through_catalog(warehouse):
    name = TableName("HR Portal", "It's [odd].`ünï`\\")
    columns = [
        ColumnSpec("token", LongType()),
        ColumnSpec("a.b `url`", StringType(), max_chars=4, padded=True),
        ColumnSpec(
            "nested",
            DataType.fromDDL("array<struct<`x y`: decimal(5,2)>>"),
            required=True,
        ),
    ]
    spec = TableSpec(
        columns,
        key=["A.B `URL`", "token"],
        key_name="PK 'password'",
        source="[secret].[t]",
    )
    assert warehouse.ensure_table(name, spec)
    assert [(table.name, table.spec) for table in warehouse.tables()] == [(name, spec)]


def test_table_name_matching_ignores_only_case_and_trailing_spaces(warehouse):
    table_names = ["a b", "a_b", "a.b", "A B ", "n" * 200, "n" * 201]
    created = [
        warehouse.ensure_table(TableName("dbo", name), NUMBERS_SPEC)
        for name in table_names
    ]
    assert created == [True, True, True, False, True, True]


def test_table_spec_rejects_duplicate_columns_and_unknown_key_columns():
    with pytest.raises(DefinitionError, match="twice"):
        TableSpec([ColumnSpec("id", LongType()), ColumnSpec("ID ", LongType())])
    with pytest.raises(DefinitionError, match="lacks"):
        TableSpec(NUMBERS_SPEC.columns, key=["other"])


def test_describe_includes_manually_added_column(spark, warehouse):
    warehouse.ensure_table(TABLE, NUMBERS_SPEC)
    spark.sql(f"ALTER TABLE {warehouse.identifier(TABLE)} ADD COLUMN note string")
    spec = warehouse.describe(TABLE).spec
    assert (spec.names, spec.key) == (["id", "note"], ("id",))


def test_failed_write_preserves_existing_rows_and_leaves_no_partial_output(
    spark, warehouse
):
    warehouse.ensure_table(TABLE, NUMBERS_SPEC)
    warehouse.replace(TABLE, spark.range(2))
    unused_folders_before = warehouse.unused_folders(TABLE)
    failing_df = spark.range(0, 1000, 1, 8).filter(
        assert_true(col("id") < 999).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace(TABLE, failing_df, arranged=True)
    assert_same_rows(warehouse.read(TABLE), [(0,), (1,)])
    assert warehouse.unused_folders(TABLE) == unused_folders_before


def test_replace_is_atomic_for_concurrent_readers(spark, warehouse):
    reader = Warehouse(spark.newSession(), warehouse.root, warehouse.name)
    warehouse.ensure_table(TABLE, NUMBERS_SPEC)
    warehouse.replace(TABLE, spark.range(2))
    in_flight_df = reader.read(TABLE)
    counts_before_commit = []
    warehouse.replace(
        TABLE,
        spark.range(5),
        approve=lambda _: counts_before_commit.append(reader.read(TABLE).count()),
    )
    assert (counts_before_commit, in_flight_df.count(), reader.read(TABLE).count()) == (
        [2],
        2,
        5,
    )
    assert len(warehouse.unused_folders(TABLE)) == 2


def test_partitions_are_replaced_and_dropped_independently(spark, warehouse):
    def make_df(*rows):
        return spark.createDataFrame(
            [(row_id, date(2024, 1, day)) for row_id, day in rows], "id int, day date"
        )

    warehouse.ensure_table(TABLE, TableSpec.of(make_df().schema, partition_by=["day"]))
    warehouse.replace_partitions(TABLE, make_df((1, 1), (2, 2), (3, 3)))
    warehouse.replace_partitions(TABLE, make_df((19, 2)))
    warehouse.replace_partitions(
        TABLE,
        make_df((20, 2), (40, 4)),
        covering=[[date(2024, 1, 3)], [date(2024, 1, 9)]],
    )
    assert_same_rows(warehouse.read(TABLE), make_df((1, 1), (20, 2), (40, 4)))
    assert len(warehouse.unused_folders(TABLE)) == 1
    with pytest.raises(DefinitionError, match="partitioned"):
        warehouse.replace(TABLE, make_df())


def test_writer_deletes_only_its_own_old_versions(spark, warehouse):
    warehouse.ensure_table(TABLE, NUMBERS_SPEC)
    warehouse.replace(TABLE, spark.range(9))
    other_writer_df = warehouse.read(TABLE)
    writer = Warehouse(spark, warehouse.root, warehouse.name, keep_replaced=1)
    for row_count in range(1, 5):
        in_flight_df = writer.read(TABLE)
        writer.replace(TABLE, spark.range(row_count))
    assert (
        other_writer_df.count(),
        in_flight_df.count(),
        writer.read(TABLE).count(),
    ) == (9, 3, 4)
    assert len(writer.unused_folders(TABLE)) == 3


def test_replaced_partition_files_are_deleted_without_affecting_other_partitions(
    spark, warehouse
):
    writer = Warehouse(spark, warehouse.root, warehouse.name, keep_replaced=0)
    df = spark.range(2).selectExpr("id", "id AS part")
    writer.ensure_table(TABLE, TableSpec.of(df.schema, partition_by=["part"]))
    for updates_df in (df, df.filter("part = 1"), df.filter("part = 1")):
        writer.replace_partitions(TABLE, updates_df)
    assert_same_rows(writer.read(TABLE), df)
    assert len(list(Path(writer.root).rglob("*.parquet"))) == 2


def test_data_dictionary_includes_manually_created_tables_and_columns(spark, warehouse):
    spec = TableSpec(
        [ColumnSpec("a: b", StringType(), required=True), *NUMBERS_SPEC.columns],
        key=["id"],
    )
    warehouse.ensure_table(TableName("dbo", "Odd Name"), spec)
    spark.sql(
        f"ALTER TABLE {warehouse.identifier(TableName('dbo', 'Odd Name'))} ADD COLUMN Added struct<x: int>"
    )
    spark.sql(f"CREATE TABLE {warehouse.identifier(TABLE)} (n int) USING parquet")
    columns = [(1, "a: b", None, True), (2, "id", 1, True), (3, "added", None, False)]
    expected = [("dbo", "odd name", *column) for column in columns] + [
        ("dbo", "numbers", 1, "n", None, False)
    ]
    assert_same_rows(list_warehouse_columns(warehouse), expected)
