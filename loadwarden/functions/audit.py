"""The two audit columns that record when a row was loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import day, month, year

from loadwarden.functions.names import column, fold, normalize_name_argument
from loadwarden.functions.times import timestamp_ntz_literal

# The audit columns, in the order they appear at the end of every mirrored table.
LOAD_TIME = "CreateETLDate"
LOAD_KEY = "CreateETLKey"
AUDIT_COLUMNS = (LOAD_TIME, LOAD_KEY)

_NORMALIZED_AUDIT_COLUMNS = [normalize_name_argument(name) for name in AUDIT_COLUMNS]


def date_key(date_col: Column) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return (year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)).cast(
        "long"
    )


def names_audit_column(name: Column | str) -> Column:
    """Check whether each value in the ``name`` column is an audit column name."""
    return fold(name).isin(_NORMALIZED_AUDIT_COLUMNS)


def is_audit_column(name: str) -> bool:
    """Check whether a Python string is an audit column name, like ``names_audit_column``."""
    return normalize_name_argument(name) in _NORMALIZED_AUDIT_COLUMNS


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns, leaving only the business columns."""
    return df.drop(*filter(is_audit_column, df.columns))


def add_audit_columns(df: DataFrame, load_time: datetime) -> DataFrame:
    """Append the load time, truncated to milliseconds, and its date key, replacing any existing audit columns."""
    truncated_time = load_time.replace(microsecond=load_time.microsecond // 1000 * 1000)
    return _with_audit_columns(df, timestamp_ntz_literal(truncated_time))


def add_audit_columns_from_date(df: DataFrame, date_column: str) -> DataFrame:
    """Like ``add_audit_columns``, but use midnight of each row's date as the load time."""
    return _with_audit_columns(df, column(date_column).cast("timestamp_ntz"))


def _with_audit_columns(df: DataFrame, load_time: Column) -> DataFrame:
    return drop_audit_columns(df).withColumns(
        {LOAD_TIME: load_time, LOAD_KEY: date_key(load_time)}
    )
