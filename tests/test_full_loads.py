"""Tests for full loads and primary keys."""

from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.types import DecimalType, IntegerType, StringType

from loadwarden.errors import DefinitionError, RowsRejected
from loadwarden.loading import add_primary_key, full_load, jobs, load_by_position
from loadwarden.session import temporary_settings
from loadwarden.sources import read_table
from loadwarden.warehouse import ColumnSpec, TableName, TableSpec
from tests.support import assert_same_rows

TABLE = TableName("dbo", "prices")
PRICES_SPEC = TableSpec(
    [
        ColumnSpec("id", IntegerType()),
        ColumnSpec("code", StringType(), required=True, max_chars=3, padded=True),
        ColumnSpec("price", DecimalType(4, 2)),
    ],
    key=["id"],
)
LOADED_ROWS = [(1, "a  ", Decimal("-0.01"))]


def raw(spark, *rows):
    return spark.createDataFrame(rows, "ID string, code string, price string")


@pytest.fixture
def prices(spark, warehouse):
    warehouse.ensure_table(TABLE, PRICES_SPEC)
    full_load(warehouse, TABLE, raw(spark, (" +01 ", "a", "-0.005")))
    return warehouse


@pytest.mark.parametrize(
    ("bad_row", "cause"),
    [
        (("2", "b", None), "2 of 2 rows with a null or repeated key"),
        (("02", "c", None), "2 of 2 rows with a null or repeated key"),
        ((None, "c", None), "without id"),
        (("3", None, None), "without code"),
        (("3", "abc ", None), "code does not fit"),
        (("3", "c", "99.995"), "price does not fit"),
        (("3", "c", "1e1"), "price does not fit"),
    ],
)
def test_invalid_row_fails_load_and_preserves_existing_rows(
    spark, prices, bad_row, cause
):
    with pytest.raises(RowsRejected, match=cause):
        full_load(prices, TABLE, raw(spark, ("2", "b", None), bad_row))
    assert_same_rows(prices.read(TABLE), LOADED_ROWS)


def test_empty_source_truncates_table(spark, prices):
    assert full_load(prices, TABLE, raw(spark)).rows == prices.read(TABLE).count() == 0


def test_primary_key_can_ignore_case_and_trailing_spaces(spark, warehouse):
    df = spark.createDataFrame([("a",), ("A ",)], "code string")
    case_sensitive_table = TableName("dbo", "exact")
    case_insensitive_table = TableName("dbo", "folding")
    warehouse.ensure_table(case_sensitive_table, TableSpec.of(df.schema, key=["code"]))
    warehouse.ensure_table(
        case_insensitive_table,
        TableSpec.of(df.schema, key=["code"], key_ignores_case=True),
    )
    assert full_load(warehouse, case_sensitive_table, df).rows == 2
    with pytest.raises(RowsRejected):
        full_load(warehouse, case_insensitive_table, df)


@pytest.mark.parametrize(
    ("expressions", "code"),
    [
        (["upper(ID)", "code"], "X  "),
        (" concat(ID, ','), code,\r\n", "x, "),
        ("code, code", "7  "),
    ],
)
def test_columns_are_mapped_by_position_and_unlisted_columns_are_null(
    spark, prices, expressions, code
):
    load_by_position(
        prices, TABLE, raw(spark, ("x", "7", "1")), expressions, "\tCODE, id,\r\n"
    )
    assert_same_rows(prices.read(TABLE), [(7, code, None)])


@pytest.mark.parametrize(
    "target_columns", ["id", "id,code,price", "id,code,,", "id,ID", "id,other", ""]
)
def test_rejects_invalid_target_column_lists(spark, prices, target_columns):
    with pytest.raises(DefinitionError):
        load_by_position(prices, TABLE, raw(spark), ["ID", "code"], target_columns)
    assert_same_rows(prices.read(TABLE), LOADED_ROWS)


def test_add_primary_key_validates_rows_and_is_idempotent(spark, warehouse):
    df = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    warehouse.ensure_table(TABLE, TableSpec.of(df.schema))
    full_load(warehouse, TABLE, df)
    metadata_without_key = warehouse.describe(TABLE)
    with pytest.raises(RowsRejected):
        add_primary_key(warehouse, TABLE, "a")
    assert warehouse.describe(TABLE) == metadata_without_key

    assert add_primary_key(warehouse, TABLE, "b, a,")
    metadata_with_key = warehouse.describe(TABLE)
    assert (metadata_with_key.spec.key_name, metadata_with_key.spec.key) == (
        "PK_dbo_prices",
        ("b", "a"),
    )
    assert not add_primary_key(warehouse, TABLE, ["b", "a"])
    assert warehouse.describe(TABLE) == metadata_with_key
    with pytest.raises(DefinitionError, match="already has"):
        add_primary_key(warehouse, TABLE, "b", "PK_other")


def test_files_have_sorted_non_overlapping_key_ranges(spark, odd_dir):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_rows = (
            jobs.cluster_by_key(spark, odd_dir)
            .orderBy("file_no", "row_in_file")
            .collect()
        )
    source_df = read_table(spark, odd_dir, "ledger_lines").select(
        "journal_id", "line_no", "amount"
    )
    assert [row[:3] for row in stored_rows] == source_df.orderBy(
        "journal_id", "line_no"
    ).collect()
    files = {
        file_no: [row.row_in_file for row in rows]
        for file_no, rows in groupby(stored_rows, lambda row: row.file_no)
    }
    assert list(files) == list(range(8))
    assert all(positions == list(range(len(positions))) for positions in files.values())
    assert len({row.file_no for row in stored_rows if row.journal_id == 7}) > 2
