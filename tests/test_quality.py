"""Tests for data quality checks and comparisons on inputs not covered by the built-in jobs."""

from datetime import date
from decimal import Decimal

from loadwarden.defaults import TYPED_ACCOUNTS
from loadwarden.quality.comparison import reconcile, build_row_history
from loadwarden.quality.constraints import key_violations
from loadwarden.quality.inspection import inspect_per_load, inspect_rows
from loadwarden.quality.profiles import find_candidate_keys, suggest_types
from loadwarden.sources import read_table
from loadwarden.warehouse import TableSpec, declared_columns
from tests.support import assert_same_rows, get_shuffle_row_counts


def test_composite_key_with_null_column_is_a_violation(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, None)], "a int, b int")
    assert_same_rows(
        key_violations(df, ["a", "b"]),
        [(1, 2, 2, "duplicate"), (2, None, 1, "null_key")],
    )


def test_reconcile_counts_row_with_changed_day_under_its_source_day(spark):
    schema = "id int, day string, total decimal(5,2)"
    low_total = Decimal("1.00")
    high_total = Decimal("2.50")
    source_df = spark.createDataFrame(
        [(1, "mon", low_total), (2, "mon", None), (3, None, high_total)], schema
    )
    target_df = spark.createDataFrame(
        [(1, "tue", high_total), (2, "mon", None), (4, None, low_total)], schema
    )
    assert_same_rows(
        reconcile(
            source_df, target_df.selectExpr("*", "1 AS stamp"), ["id"], "day", "total"
        ),
        [
            ("mon", 2, 2, 0, 0, 1, low_total - high_total),
            (None, 1, 1, 1, 1, 0, high_total - low_total),
        ],
    )


def test_key_search_finds_three_column_key_and_rejects_unique_column_with_nulls(spark):
    rows = [
        (a, b, c, 4 * a + 2 * b + c or None)
        for a in (0, 1)
        for b in (0, 1)
        for c in (0, 1)
    ]
    candidates_df = find_candidate_keys(
        spark.createDataFrame(rows, "a int, b int, c int, d int"),
        ["a", "b", "c", "d"],
        3,
    )
    assert_same_rows(candidates_df.filter("is_key"), [("a,b,c", 0, 0, True, True)])
    assert_same_rows(
        candidates_df.filter("key_columns IN ('a', 'a,b', 'a,d')").select(
            "null_rows", "surplus_rows"
        ),
        [(0, 6), (0, 4), (1, 0)],
    )


def test_key_search_shuffles_never_exceed_input_row_count(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        *(
            f"id % {cardinality} AS c{cardinality}"
            for cardinality in (101, 103, 107, 202)
        )
    )
    original_collect = type(df).collect
    collected_dfs = []
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda step_df: collected_dfs.append(step_df) or original_collect(step_df),
    )
    candidates_df = find_candidate_keys(df, df.columns)
    assert (
        max(
            row_count
            for step_df in collected_dfs
            for row_count in get_shuffle_row_counts(step_df)
        )
        == 500
    )
    assert candidates_df.filter("is_minimal").count() == 5


def test_key_search_counts_null_and_duplicate_rows_separately(spark):
    rows = [
        (1, "a", b""),
        (1, "a", b""),
        (1, "A", None),
        (2, "a ", None),
        (None, "", b"x"),
        (None, "", b"x"),
    ]
    df = spark.createDataFrame(rows, "place int, `a.b` string, count binary")
    expected_counts = {
        "place": (2, 2),
        "a.b": (0, 2),
        "count": (2, 2),
        "place,a.b": (2, 1),
        "place,count": (4, 1),
    }
    expected_counts |= {"a.b,count": (2, 2)}
    assert_same_rows(
        find_candidate_keys(df, df.columns),
        [(key, *expected_counts[key], False, False) for key in expected_counts],
    )
    assert_same_rows(
        find_candidate_keys(df.limit(0), df.columns),
        [(key, 0, 0, True, "," not in key) for key in expected_counts],
    )


def test_inspect_per_load_matches_inspecting_each_load_separately(spark, odd_dir):
    extracts_df = read_table(spark, odd_dir, "account_extracts")
    results_by_date = inspect_per_load(extracts_df, TYPED_ACCOUNTS, "extract_date")
    for day in (date(2024, 1, 1), date(2024, 1, 2)):
        assert results_by_date[day] == inspect_rows(
            extracts_df.filter(extracts_df.extract_date == day), TYPED_ACCOUNTS
        )


def test_suggests_narrowest_types_that_fit_all_rows(spark):
    values_by_type = {
        "tinyint NOT NULL": ["0", " 255"],
        "smallint NOT NULL": ["0", "399"],
        "smallint NULL": ["-1", None],
        "int NOT NULL": [" +007 ", "-2147483648"],
        "bigint NULL": ["2147483648", None],
        "decimal(5,3) NOT NULL": ["0012.5", "-0.125"],
        "decimal(38,0) NULL": ["9" * 38, None],
        "date NULL": ["0001-01-01", None],
        "varchar(1) NULL": [None, None],
        "varchar(10) NOT NULL": ["2023-02-29", ""],
        "varchar(38) NOT NULL": ["9" * 38, "0.1"],
        "nvarchar(MAX) NOT NULL": ["é", "x" * 4001],
    }
    schema = ", ".join(f"c{i:02} string" for i in range(len(values_by_type)))
    df = spark.createDataFrame(list(zip(*values_by_type.values())), schema)
    suggestions = sorted(suggest_types(df).collect())
    assert [row.declared_type for row in suggestions] == list(values_by_type)
    assert not inspect_rows(
        df, TableSpec(declared_columns(",".join(map(" ".join, suggestions))))
    ).problems


def test_row_version_stays_open_on_duplicate_key_and_closes_on_missing_key(spark):
    (
        first_date,
        duplicate_date,
        unchanged_date,
        missing_date,
        reinserted_date,
        changed_date,
    ) = (date(2024, 1, day) for day in (1, 2, 5, 6, 9, 10))
    extract_values = [
        (first_date, None),
        (duplicate_date, "x"),
        (duplicate_date, "y"),
        (unchanged_date, None),
        (reinserted_date, None),
        (changed_date, ""),
    ]
    rows = [(day, 1, value) for day, value in extract_values] + [
        (missing_date, None, "z")
    ]
    history_df = build_row_history(
        spark.createDataFrame(rows, "extract_date date, id int, value string"), ["id"]
    )
    assert_same_rows(
        history_df,
        [
            (1, None, first_date, missing_date),
            (1, None, reinserted_date, changed_date),
            (1, "", changed_date, None),
        ],
    )
