"""Tests for creating tables, keys and loaders from user-supplied column lists."""

from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from loadwarden import loading
from loadwarden.catalog import CatalogSnapshot
from loadwarden.catalog.audits import count_orphaned_rows
from loadwarden.catalog.dictionary import build_column_lists
from loadwarden.catalog.inventory import list_tables
from loadwarden.catalog.warehouses import read_warehouse_snapshot
from loadwarden.errors import DefinitionError, RowsRejected, SourceNotFound
from loadwarden.functions.datatypes import declared_type, max_chars, spark_type
from loadwarden.plans.provisioning import find_missing_load_objects
from loadwarden.warehouse import (
    ColumnSpec,
    Loader,
    TableName,
    TableSpec,
    Warehouse,
    declared_columns,
)
from tests.support import assert_same_rows, make_dataframe

RAW = TableName("raw", "prices")
PRICES = TableName("dbo", "prices")
COLUMN_DEFINITIONS = (
    "id int NOT NULL,\r\nprice decimal(4,2) NULL,\r\nnote nvarchar(5) NULL,\r\n"
)


def write_raw_table(warehouse, *rows):
    warehouse.replace(
        RAW, warehouse.spark.createDataFrame(rows, "code string, cents string")
    )


@pytest.fixture
def loader(warehouse):
    warehouse.ensure_table(RAW, TableSpec(declared_columns("code text, cents text")))
    write_raw_table(warehouse, ("1", "250"))
    return Loader(
        warehouse.identifier(RAW), "int(cents) / 100, code,", "price, ID,\r\n"
    )


def get_planned_actions(steps) -> list[str]:
    return [step.planned_action for step in steps]


def test_declared_columns_parses_types_lengths_and_nullability():
    text = """
        [a]], b]TINYINT not  null, čas datetime2(3), n Numeric ( 5 , 2 ) NULL, d decimal, c nchar,
        t varchar(max) NOT NULL, v varbinary(8),
    """
    assert declared_columns(text) == [
        ColumnSpec("a], b", ShortType(), required=True, source_type="tinyint"),
        ColumnSpec("čas", TimestampNTZType(), source_type="datetime2", time_scale=3),
        ColumnSpec("n", DecimalType(5, 2), source_type="numeric"),
        ColumnSpec("d", DecimalType(18, 0), source_type="decimal"),
        ColumnSpec("c", StringType(), max_chars=1, padded=True, source_type="nchar"),
        ColumnSpec("t", StringType(), required=True, source_type="varchar"),
        ColumnSpec("v", BinaryType(), source_type="varbinary", max_bytes=8),
    ]


@pytest.mark.parametrize(
    "text",
    ["", ",", "a", "a int,,", "a int b int", "a intNULL", "a geography", "[a int"],
)
def test_declared_columns_rejects_invalid_definition(text):
    with pytest.raises(DefinitionError):
        declared_columns(text)


def test_data_dictionary_declarations_round_trip_to_mapped_types(spark, sample_dir):
    columns_df = (
        CatalogSnapshot.read(spark, sample_dir)
        .typed_columns()
        .filter(spark_type().isNotNull())
    )
    required = ~columns_df["is_nullable"]
    mappings = (
        columns_df.select(declared_type(required), spark_type(), max_chars(), required)
        .distinct()
        .collect()
    )
    assert len(mappings) > 30
    for declaration, *expected in mappings:
        [parsed] = declared_columns(f"name {declaration}")
        assert [
            parsed.data_type.simpleString(),
            parsed.max_chars,
            parsed.required,
        ] == expected


def test_setup_defaults_to_dry_run(warehouse, loader):
    steps = loading.set_up_load(
        warehouse, PRICES, COLUMN_DEFINITIONS, loader, "id,", PRICES.key_name("", "v1")
    )
    assert steps == [
        ("dbo", "prices", "U", "create"),
        ("dbo", "dbo_prices_v1", "PK", "create"),
        ("dbo", "FullLoad_prices", "P", "create"),
    ]
    assert not warehouse.exists(PRICES)


@pytest.mark.parametrize(
    ("key", "columns"), [("other", "price, id"), ("id", "price, other")]
)
def test_setup_rejects_unknown_column_without_creating_table(
    warehouse, loader, key, columns
):
    with pytest.raises(DefinitionError, match="other"):
        loading.set_up_load(
            warehouse,
            PRICES,
            COLUMN_DEFINITIONS,
            loader._replace(columns=columns),
            key,
            execute=True,
        )
    assert not warehouse.exists(PRICES)


def test_stored_loader_reads_current_source_in_new_session(spark, warehouse, loader):
    loading.set_up_load(
        warehouse, PRICES, COLUMN_DEFINITIONS, loader, "id", execute=True
    )
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root, warehouse.name)
    assert loading.run_loader(reopened_warehouse, PRICES).rows == 1
    write_raw_table(warehouse, ("2", "5"), ("3", None))
    loading.run_loader(reopened_warehouse, PRICES)

    write_raw_table(warehouse, ("4", "1"), ("04", "1"))
    with pytest.raises(RowsRejected):
        loading.run_loader(reopened_warehouse, PRICES)
    spark.sql(f"DROP TABLE {loader.source}")
    with pytest.raises(SourceNotFound):
        loading.run_loader(reopened_warehouse, PRICES)
    assert_same_rows(
        warehouse.read(PRICES), [(2, Decimal("0.05"), None), (3, None, None)]
    )


def test_catalog_jobs_include_objects_created_by_setup(spark, warehouse, loader):
    definitions = (
        COLUMN_DEFINITIONS
        + "a char(2), b text, c tinyint, d datetime, e image, f bit, g money, h float"
    )
    loading.set_up_load(
        warehouse, PRICES, definitions, loader, "price, id", execute=True
    )
    snapshot = read_warehouse_snapshot(warehouse, Warehouse.scratch(spark))
    assert_same_rows(
        list_tables(snapshot), [(warehouse.name, *table) for table in (PRICES, RAW)]
    )
    assert count_orphaned_rows(snapshot).isEmpty()

    [column_lists] = (
        build_column_lists(snapshot).filter("key_columns = 'price,id'").collect()
    )
    assert (
        tuple(declared_columns(column_lists.definitions))
        == warehouse.describe(PRICES).spec.columns
    )

    load = {
        "kind": "load",
        "target_database": warehouse.name,
        "target_object": "prices",
    }
    requests = [
        load | {"request_id": 1, "target_schema": "DBO"},
        load | {"request_id": 2, "target_schema": "raw"},
    ]
    missing_df = find_missing_load_objects(
        make_dataframe(spark, "load_requests", requests), snapshot
    )
    assert_same_rows(
        missing_df, [(2, "P", "FullLoad_prices"), (2, "PK", "PK_raw_prices")]
    )


def test_snapshot_queries_catalog_once_per_schema(spark, warehouse, monkeypatch):
    for i in range(6):
        warehouse.ensure_table(
            TableName(f"s{i % 2}", f"t{i}"), TableSpec(declared_columns("id int"))
        )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    tables_df = list_tables(read_warehouse_snapshot(warehouse))
    assert_same_rows(
        tables_df, [(warehouse.name, f"s{i % 2}", f"t{i}") for i in range(6)]
    )
    assert (
        len(
            [
                statement
                for statement in statements
                if not statement.startswith("SHOW DATABASES")
            ]
        )
        == 2
    )


def test_snapshot_handles_partition_columns_nested_types_and_special_characters(
    spark, warehouse
):
    warehouse.ensure_table(
        PRICES,
        TableSpec(declared_columns("day date, [a: b] int"), partition_by=["day"]),
    )
    warehouse.ensure_table(
        RAW,
        TableSpec([ColumnSpec("a\tb", ShortType()), ColumnSpec(r"a\tb", StringType())]),
    )
    nested_type = "map<string,array<struct<x:bigint,y:array<int>,z:decimal(4,2)>>>"
    table = TableName("dbo", "foreign")
    spark.sql(
        f"CREATE TABLE {warehouse.identifier(table)} (deep {nested_type}, code varchar(3)) USING parquet"
    )
    spark.sql(
        f"CREATE VIEW {warehouse.identifier(TableName('dbo', 'ones'))} AS SELECT 1 AS one"
    )
    snapshot = read_warehouse_snapshot(warehouse)
    assert_same_rows(
        snapshot.table("cat_objects").filter("type = 'V'").select("name"), [("ones",)]
    )
    columns_df = snapshot.typed_columns().select("column_id", "ColumnName", "type_name")
    expected = [
        (1, "day", "date"),
        (2, "a: b", "int"),
        (1, "a\tb", "smallint"),
        (2, r"a\tb", "nvarchar"),
    ]
    assert_same_rows(
        columns_df,
        [
            *expected,
            (1, "deep", nested_type),
            (2, "code", "nvarchar"),
            (1, "one", "int"),
        ],
    )
    assert list_tables(read_warehouse_snapshot(Warehouse.scratch(spark))).isEmpty()
