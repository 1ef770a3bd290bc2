"""Tests for column expressions using hand-picked inputs."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from loadwarden.functions import audit, datatypes, names, text, times
from loadwarden.functions.patterns import matches_pattern
from loadwarden.warehouse import TableName


def value(spark, expression):
    return spark.range(1).select(expression).first()[0]


def string(literal):
    return lit(literal).cast("string")


def at(iso_timestamp: str):
    return times.timestamp_ntz_literal(datetime.fromisoformat(iso_timestamp))


@pytest.mark.parametrize(
    ("raw", "trimmed"),
    [
        ("\t a \n b\r\n", "a \n b"),
        (None, None),
        ("\t\t\t", ""),
        ("\xa0 a \f ", "\xa0 a \f"),
        ("tnr\\", "tnr\\"),
    ],
)
def test_trim_whitespace_matches_in_python_and_sql(spark, raw, trimmed):
    text.register_trim_function(spark)
    assert value(spark, text.trim_whitespace(string(raw))) == trimmed
    assert spark.sql("SELECT trim_whitespace(:raw)", {"raw": raw}).first()[0] == trimmed


@pytest.mark.parametrize(
    ("raw", "cleaned", "items"),
    [
        ("a,b,\r\n", "a,b", ["a", "b"]),
        ("a,,", "a,", ["a", ""]),
        ("a ,", "a ", ["a"]),
        ("\ta b ,\n c", "a b ,\n c", ["a b", "c"]),
        (" , ", "", []),
    ],
)
def test_list_parsing_strips_one_trailing_comma(spark, raw, cleaned, items):
    assert value(spark, text.clean_list(string(raw))) == cleaned
    assert (
        value(spark, text.split_list(string(raw)))
        == text.parse_list_argument(raw)
        == items
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("[].a \n😀", max_size=5), min_size=4, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_qualified_name_quoting_round_trips(spark, cases):
    df = spark.createDataFrame(cases, "a string, b string, c string, d string")
    message = concat(
        lit("in "), names.qualified_name(*df.columns), lit(". See [other]")
    )
    parsed_df = df.select(
        names.split_qualified_name(names.extract_first_quoted_name(message)[0])
    )
    assert [parts for (parts,) in parsed_df.collect()] == cases


@pytest.mark.parametrize(
    ("prefix", "suffix", "expected"),
    [
        (None, None, "PK_dbo_T"),
        ("PK", "v1", "PK_dbo_T_v1"),
        ("", "", "dbo_T"),
        ("K_", "_v", "K_dbo_T_v"),
    ],
)
def test_key_name_applies_prefix_and_suffix(spark, prefix, suffix, expected):
    assert (
        value(
            spark, names.key_name(lit("dbo"), lit("T"), string(prefix), string(suffix))
        )
        == expected
    )
    assert (
        TableName("dbo", "T").key_name(*([] if prefix is None else [prefix, suffix]))
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "matched", "missed"),
    [
        ("Master%", "MASTER\nx", "a master"),
        ("a_c", "a😀c", "ac"),
        ("a\\%", "a\\b", "a%"),
        ("[A-C]_", "b\n", "dx"),
        ("[^a-c]", "😀", "B"),
        ("%[_]d", "x_d", "xyd"),
        ("[%][[]", "%[", "a["),
        ("[a-]", "-", "b"),
        ("[a].", "a.", "ab"),
        ("[c-ax]", "x", "b"),
        ("a[", "a[", "a"),
        ("[a]", "a", "a\n"),
    ],
)
def test_like_pattern_matching(spark, pattern, matched, missed):
    assert value(spark, matches_pattern(lit(matched), pattern))
    assert not value(spark, matches_pattern(lit(missed), pattern))


def test_pattern_matching_can_be_case_sensitive(spark):
    assert not value(spark, matches_pattern(lit("abc"), "A%", ignore_case=False))


@pytest.mark.parametrize(
    ("start", "end", "minutes", "weeks"),
    [
        ("2024-01-29 10:00:59", "2024-01-29 10:01:00", 1, 0),
        ("2024-01-29 10:00:00", "2024-01-29 10:00:59.999999", 0, 0),
        ("2024-01-27 23:59:59", "2024-01-28 00:00:00", 1, 1),
        ("2024-01-28 00:00:00", "2024-01-27 23:59:59", -1, -1),
        ("2024-01-28 23:59:00", "2024-01-29 00:01:00", 2, 0),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1, 0),
        ("2024-03-10 01:30:00", "2024-03-10 02:30:00", 60, 0),
        ("9999-12-31 23:59:59.999999", "0001-01-01 00:00:00", -5_258_964_959, -521_722),
    ],
)
def test_boundary_counts_are_independent_of_time_zone(
    spark, start, end, minutes, weeks
):
    expected_micros = (
        datetime.fromisoformat(end) - datetime.fromisoformat(start)
    ) // timedelta(microseconds=1)
    assert value(spark, times.count_minute_boundaries(at(start), at(end))) == minutes
    assert value(spark, times.count_week_boundaries(at(start), at(end))) == weeks
    assert value(spark, times.micros_between(at(start), at(end))) == expected_micros


def test_audit_columns_replace_existing_ones_and_preserve_local_time(spark):
    df = spark.createDataFrame([(1, 2)], ["createetlkey ", "a.b"])
    load_time = datetime(2024, 1, 30, 23, 59, 59, 999_999, timezone(timedelta(hours=5)))
    assert audit.add_audit_columns(df, load_time).first().asDict() == {
        "a.b": 2,
        "CreateETLDate": datetime(2024, 1, 30, 23, 59, 59, 999_000),
        "CreateETLKey": 20240130,
    }


def test_declared_types_and_spark_type_mapping(spark):
    cases = {
        ("nvarchar", 100, 0, 0): ("nvarchar(50) NULL", "string"),
        ("varchar", -1, 0, 0): ("varchar(MAX) NULL", "string"),
        ("numeric", 9, 18, 2): ("numeric(18,2) NULL", "decimal(18,2)"),
        ("datetime2", 7, 23, 3): ("datetime2(3) NULL", "timestamp_ntz"),
        ("timestamp", 8, 0, 0): ("timestamp NULL", "binary"),
        ("geography", -1, 0, 0): ("geography NULL", None),
    }
    df = spark.createDataFrame(
        list(cases), "type_name string, max_length int, precision int, scale int"
    )
    assert df.select(
        datatypes.declared_type(lit(False)), datatypes.spark_type()
    ).collect() == [*cases.values()]
