"""Data quality jobs for any table in a data folder.

Column lists may be passed as comma-separated strings. ``per`` lists the columns that identify a load;
if it is empty, the whole table is treated as one load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadwarden.defaults import (
    ACCOUNT_DEFINITIONS,
    ACCOUNT_KEY,
    EXTRACTS,
    LEDGER,
    TYPED_ACCOUNTS,
)
from loadwarden.functions.text import parse_list_argument
from loadwarden.quality import comparison, constraints, conversion, profiles
from loadwarden.sources import read_table
from loadwarden.warehouse import TableSpec, declared_columns

Names = str | Sequence[str]

PER_EXTRACT = ("extract_date",)
REQUIRED_ACCOUNT_COLUMNS = tuple(
    column_spec.name for column_spec in TYPED_ACCOUNTS.columns if column_spec.required
)
LEDGER_KEY_CANDIDATES = (
    "journal_id",
    "line_no",
    "account_code",
    "amount",
    "posted_on",
    "entered_at",
    "row_version",
)


def key_violations(
    spark: SparkSession,
    data_dir: str,
    table: str = EXTRACTS,
    key: Names = ACCOUNT_KEY,
    per: Names = PER_EXTRACT,
) -> DataFrame:
    """Report the null and duplicate keys in each load."""
    return constraints.key_violations(
        read_table(spark, data_dir, table),
        parse_list_argument(key),
        parse_list_argument(per),
    )


def key_violations_collated(
    spark: SparkSession,
    data_dir: str,
    table: str = EXTRACTS,
    code: str = ACCOUNT_KEY[0],
    per: Names = PER_EXTRACT,
) -> DataFrame:
    """Report the keys in each load that collide when case and trailing spaces are ignored."""
    return constraints.find_normalized_key_collisions(
        read_table(spark, data_dir, table), code, parse_list_argument(per)
    )


def null_violations(
    spark: SparkSession,
    data_dir: str,
    table: str = EXTRACTS,
    required: Names = REQUIRED_ACCOUNT_COLUMNS,
    per: Names = PER_EXTRACT,
) -> DataFrame:
    """Count the nulls in each load's required columns."""
    return constraints.count_null_violations(
        read_table(spark, data_dir, table),
        parse_list_argument(required),
        parse_list_argument(per),
    )


def type_violations(
    spark: SparkSession,
    data_dir: str,
    table: str = EXTRACTS,
    definitions: str = ACCOUNT_DEFINITIONS,
    per: Names = PER_EXTRACT,
) -> DataFrame:
    """Report the raw values in each load that exceed the declared length or fail type conversion."""
    spec = TableSpec(declared_columns(definitions))
    return conversion.count_type_violations(
        read_table(spark, data_dir, table), spec, parse_list_argument(per)
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, table: str = EXTRACTS, per: Names = PER_EXTRACT
) -> DataFrame:
    """Profile the string columns in each load."""
    return profiles.profile_text(
        read_table(spark, data_dir, table), parse_list_argument(per)
    )


def suggested_column_types(
    spark: SparkSession, data_dir: str, table: str = EXTRACTS, per: Names = PER_EXTRACT
) -> DataFrame:
    """Infer the narrowest type that accepts all values of each string column, per load."""
    return profiles.suggest_types(
        read_table(spark, data_dir, table), parse_list_argument(per)
    )


def reload_diff(
    spark: SparkSession, data_dir: str, table: str = EXTRACTS, key: Names = ACCOUNT_KEY
) -> DataFrame:
    """Report the keys inserted, deleted or updated in each extract."""
    return comparison.diff_extracts(
        read_table(spark, data_dir, table), parse_list_argument(key)
    )


def extract_history(
    spark: SparkSession, data_dir: str, table: str = EXTRACTS, key: Names = ACCOUNT_KEY
) -> DataFrame:
    """Build an SCD Type 2 history from the extracts, with validity dates for each row version."""
    return comparison.build_row_history(
        read_table(spark, data_dir, table), parse_list_argument(key)
    )


def candidate_keys(
    spark: SparkSession,
    data_dir: str,
    table: str = LEDGER.table,
    columns: Names = LEDGER_KEY_CANDIDATES,
) -> DataFrame:
    """Report which of the columns, alone or in pairs, could be the table's primary key."""
    return profiles.find_candidate_keys(
        read_table(spark, data_dir, table), parse_list_argument(columns)
    )


def approx_distinct_values(
    spark: SparkSession, data_dir: str, table: str = LEDGER.table
) -> DataFrame:
    """Estimate the number of distinct values in each column of a table."""
    return profiles.estimate_distinct(read_table(spark, data_dir, table))
