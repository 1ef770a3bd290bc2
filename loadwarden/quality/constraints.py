"""Primary key and NOT NULL constraint checks. ``group_cols`` lists the columns that identify a load."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from loadwarden.functions.names import column, fold


def any_null(values: Iterable[Column]) -> Column:
    """Return whether any of the values is null."""
    return reduce(or_, (value.isNull() for value in values))


def key_violations(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their ``row_count``."""
    has_null_key = any_null(map(column, key))
    return (
        df.groupBy(*map(column, [*group_cols, *key]))
        .agg(count("*").alias("row_count"))
        .filter(has_null_key | (col("row_count") > 1))
        .withColumn("violation", when(has_null_key, "null_key").otherwise("duplicate"))
    )


def find_normalized_key_collisions(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find string keys that collide when case and trailing spaces are ignored."""
    return (
        df.filter(column(key_col).isNotNull())
        .groupBy(*map(column, group_cols), fold(column(key_col)).alias("folded_code"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(column(key_col)).alias("spellings"),
            F.min(column(key_col)).alias("first_spelling"),
        )
        .filter(col("row_count") > 1)
    )


def count_null_violations(
    df: DataFrame, required_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls in each required column in a single pass."""
    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column(name))).alias("null_count"),
        )
        for name in required_cols
    ]
    return (
        df.groupBy(*map(column, group_cols))
        .agg(array(*count_exprs).alias("counts"))
        .select(*map(column, group_cols), inline("counts"))
        .withColumn("passes", col("null_count") == 0)
    )
